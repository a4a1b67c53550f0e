-- uses: readings
SELECT * EXCLUDE (is_main, readable) FROM readings WHERE NOT is_main
