-- uses: having_count
SELECT * FROM having_count ORDER BY avg_accidents DESC, holiday_name LIMIT 5
