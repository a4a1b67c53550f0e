-- uses: full_refresh
WITH stored AS (
    SELECT 'collisions' AS dataset, date, number_of_persons_injured AS injured FROM silver_collisions
    UNION ALL SELECT 'holidays', date::DATE, NULL FROM (SELECT DISTINCT date, name, types FROM ingest_holiday_years)
    UNION ALL SELECT 'weather', date, NULL FROM silver_weather
    UNION ALL SELECT unnest(['daily_stats.parquet', 'daily_stats.csv']), date, number_of_persons_injured FROM full_refresh
)
SELECT
    dataset, year(date)::INTEGER AS year,
    count(*) AS row_count, count(DISTINCT date) AS days, sum(injured)::BIGINT AS injured
FROM stored
GROUP BY ALL
