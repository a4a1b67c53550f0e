-- uses: crashes
SELECT date, borough, zip_code, is_weekend, count(*) AS total_accidents FROM crashes WHERE year >= 2020 GROUP BY ALL
