-- uses: silver_station_weather, weather_days
SELECT
    station, count(*) AS days, count(m.date) AS shared_days,
    avg((m.weather_condition = CASE WHEN s.has_snow THEN 'Snow' WHEN s.has_rain THEN 'Rain'
        WHEN s.is_foggy THEN 'Fog' ELSE 'Clear' END)::INTEGER) AS agreement,
    avg(abs(s.temp_max_c - m.max_temp)) AS temp_gap_c
FROM silver_station_weather s LEFT JOIN weather_days m ON m.date = s.date
GROUP BY station
