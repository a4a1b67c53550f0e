-- uses: silver_station_weather
SELECT station, date, temp_max_c AS max_temp, temp_min_c AS min_temp FROM silver_station_weather
