-- uses: station_numbers
SELECT station, date, tmax, round(tmax_value / 10, 1) AS temp_max_c FROM station_numbers
