-- uses: crashes, silver_weather
SELECT collision_id, date, temp_max_c, temp_min_c, has_rain, has_snow, is_foggy
FROM crashes LEFT JOIN silver_weather USING (date)
