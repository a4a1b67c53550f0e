-- uses: crashes, silver_holidays
SELECT collision_id, date, holiday_name, types FROM crashes LEFT JOIN silver_holidays USING (date)
