-- uses: station_numbers
SELECT station, date, prcp, snow, (prcp_value > 0) IS TRUE AS has_rain, (snow_value > 0) IS TRUE AS has_snow
FROM station_numbers
