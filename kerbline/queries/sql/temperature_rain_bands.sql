-- uses: daily_city_series
SELECT
    (floor(max_temp / 5) * 5)::INTEGER AS temp_band_c,
    CASE WHEN precipitation_mm <= 0 THEN 'dry' WHEN precipitation_mm < 10 THEN 'light'
        WHEN precipitation_mm >= 10 THEN 'heavy' END AS rain_band,
    count(*) AS days, sum(crashes)::BIGINT AS crashes, avg(crashes) AS avg_crashes,
    sum(injured + killed) / nullif(sum(crashes), 0) AS severity_rate
FROM daily_city_series
GROUP BY ALL
