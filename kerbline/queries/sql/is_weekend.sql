-- uses: crashes
SELECT collision_id, date, dayname(date) IN ('Saturday', 'Sunday') AS is_weekend FROM crashes
