-- uses: enrich_collisions
SELECT
    borough,
    count(*) AS total_crashes,
    avg(number_of_persons_injured::BIGINT + number_of_persons_killed) AS severity_rate
FROM enrich_collisions
WHERE borough <> 'UNKNOWN'
GROUP BY ALL
ORDER BY total_crashes DESC
