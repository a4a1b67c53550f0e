-- uses: readings
SELECT * EXCLUDE (is_main, station, latitude, longitude, readable) FROM readings WHERE is_main AND readable
