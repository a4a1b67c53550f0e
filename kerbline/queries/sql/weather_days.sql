-- The main station's weather with one row per date.
-- uses: silver_weather
SELECT
    date,
    max(temp_max_c) AS max_temp, min(temp_min_c) AS min_temp, max(precipitation_mm) AS precipitation_mm,
    bool_or(has_rain) AS has_rain, bool_or(has_snow) AS has_snow, bool_or(is_foggy) AS is_foggy,
    CASE WHEN bool_or(has_snow) THEN 'Snow' WHEN bool_or(has_rain) THEN 'Rain' WHEN bool_or(is_foggy) THEN 'Fog'
        ELSE 'Clear' END AS weather_condition
FROM silver_weather
GROUP BY date
