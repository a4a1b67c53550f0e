-- uses: enrich_collisions
SELECT *
FROM (
    SELECT if(is_weekend, 'Weekend', 'Weekday') AS day_type, sum(COLUMNS('number_of_.*'))::BIGINT
    FROM enrich_collisions GROUP BY ALL
) UNPIVOT ("Count" FOR "Metric" IN (COLUMNS('number_of_.*')))
