-- uses: unique_crashes, silver_station_weather
WITH candidates AS (
    SELECT
        collision_id, station, temp_max_c, precipitation_mm,
        2 * 6371 * asin(least(1, sqrt(sin(radians(s.latitude - c.latitude) / 2) ^ 2
            + cos(radians(s.latitude)) * cos(radians(c.latitude)) * sin(radians(s.longitude - c.longitude) / 2) ^ 2
        ))) AS distance_km,
        CASE WHEN has_snow THEN 'Snow' WHEN has_rain THEN 'Rain' WHEN is_foggy THEN 'Fog' ELSE 'Clear' END AS label
    FROM (SELECT * FROM unique_crashes WHERE located) c
    JOIN (
        SELECT * FROM silver_station_weather
        WHERE abs(latitude) <= 90 AND abs(longitude) <= 180 AND (latitude <> 0 OR longitude <> 0)
    ) s USING (date)
    QUALIFY distance_km <= 5 AND row_number() OVER (PARTITION BY collision_id ORDER BY distance_km, station) = 1
)
SELECT
    collision_id, date, station, distance_km, temp_max_c, precipitation_mm,
    coalesce(label, 'Unknown') AS weather_condition
FROM unique_crashes LEFT JOIN candidates USING (collision_id)
WHERE year >= 2020
