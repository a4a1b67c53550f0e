-- uses: silver_station_weather
WITH compared AS (
    SELECT
        station, date, temp_max_c, round(temp_max_c * 10) AS tenths,
        quantile_cont(round(temp_max_c * 10), [0.25, 0.5, 0.75]) OVER (PARTITION BY date) AS quartiles,
        count(*) OVER (PARTITION BY date) AS stations
    FROM silver_station_weather
    WHERE temp_max_c IS NOT NULL
)
SELECT
    station, date, temp_max_c, quartiles[2] / 10 AS network_median_c, stations,
    CASE WHEN stations < 5 THEN 'not_judged' ELSE 'outlier' END AS verdict
FROM compared
WHERE stations < 5 OR abs(tenths - quartiles[2]) > greatest(3 * (quartiles[3] - quartiles[1]) / 1.349, 20)
