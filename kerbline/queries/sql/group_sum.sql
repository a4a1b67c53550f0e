-- uses: crashes
SELECT date, borough, zip_code, is_weekend, count(*) AS total_accidents, sum(COLUMNS('number_of_.*'))::BIGINT
FROM crashes
WHERE year >= 2020
GROUP BY ALL
