-- uses: station_numbers
SELECT station, date, wt01, wt02, wt01_code, wt02_code FROM station_numbers
