-- uses: merge_collision_updates
SELECT
    make_date(year, month, 1) AS month_start, borough, count(*) AS crashes,
    sum(number_of_persons_injured)::BIGINT AS injured, sum(number_of_persons_killed)::BIGINT AS killed
FROM merge_collision_updates
WHERE date IS NOT NULL
GROUP BY ALL
