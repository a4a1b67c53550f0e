-- uses: enrich_collisions
WITH sources AS (
    SELECT date, 'holiday' AS source FROM silver_holidays
    UNION ALL SELECT date, 'weather' FROM silver_weather
    UNION ALL SELECT date, 'crash' FROM silver_collisions
    UNION ALL SELECT date, 'enriched' FROM enrich_collisions
)
SELECT
    date,
    count(*) FILTER (source = 'holiday') AS holiday_rows,
    count(*) FILTER (source = 'weather') AS weather_rows,
    count(*) FILTER (source = 'crash') AS crashes,
    count(*) FILTER (source = 'enriched') AS gold_accidents,
    gold_accidents - crashes AS overcount
FROM sources
WHERE year(date) >= 2020
GROUP BY date
HAVING holiday_rows > 1 OR weather_rows > 1
