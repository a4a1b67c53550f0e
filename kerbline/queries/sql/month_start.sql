-- uses: crashes
SELECT collision_id, date, make_date(year, month, 1) AS month_start FROM crashes
