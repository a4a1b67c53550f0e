-- uses: enrich_collisions
SELECT
    make_date(year, month, 1) AS month_start,
    count(*) AS total_accidents,
    sum(number_of_persons_injured)::BIGINT AS total_injured
FROM enrich_collisions
GROUP BY ALL
ORDER BY ALL
