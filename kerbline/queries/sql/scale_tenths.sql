-- uses: station_numbers
SELECT station, date, prcp, prcp_value / 10 AS precipitation_mm FROM station_numbers
