-- uses: crashes
SELECT collision_id, date, year, month FROM crashes
