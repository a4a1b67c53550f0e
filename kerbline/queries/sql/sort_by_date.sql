-- uses: group_count
SELECT * FROM group_count ORDER BY date
