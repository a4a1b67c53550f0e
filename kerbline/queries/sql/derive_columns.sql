-- uses: join_weather
SELECT *, temp_max_c AS max_temp, temp_min_c AS min_temp FROM join_weather
