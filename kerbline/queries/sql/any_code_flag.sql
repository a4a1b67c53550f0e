-- uses: station_numbers
SELECT station, date, wt01, wt02, (1 IN (wt01_code, wt02_code)) IS TRUE AS is_foggy FROM station_numbers
