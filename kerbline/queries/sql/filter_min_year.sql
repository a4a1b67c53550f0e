-- uses: crashes
SELECT collision_id, date FROM crashes WHERE year >= 2020
