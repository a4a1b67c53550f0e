-- uses: silver_station_weather
SELECT s.station, s.date, temp_max_c, temp_min_c, precipitation_mm, snow_mm
FROM station_weather raw JOIN silver_station_weather s ON s.station = raw.station AND s.date::VARCHAR = raw.date
