-- uses: daily_city_series
WITH counted AS (
    SELECT zip_code, date, count(*) AS n FROM crashes WHERE year >= 2020 AND zip_code IS NOT NULL GROUP BY ALL
), grid AS (
    SELECT zip_code, unnest((SELECT list(date) FROM daily_city_series)) AS date
    FROM (SELECT DISTINCT zip_code FROM counted)
), dense AS (
    SELECT zip_code, coalesce(n, 0) AS n, d.*
    FROM grid JOIN daily_city_series d USING (date) LEFT JOIN counted USING (zip_code, date)
)
SELECT
    zip_code,
    sum(n)::BIGINT AS crashes,
    avg(n) FILTER (weather_condition IN ('Rain', 'Snow')) / nullif(avg(n) FILTER (weather_condition = 'Clear'), 0)
        AS wet_ratio,
    nullif(corr(n, precipitation_mm), 'NaN') AS rain_correlation,
    nullif(corr(n, max_temp), 'NaN') AS temp_correlation
FROM dense
GROUP BY zip_code
