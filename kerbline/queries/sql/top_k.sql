-- uses: sort_by_measure
SELECT * FROM sort_by_measure ORDER BY total_crashes DESC, borough, zip_code NULLS FIRST LIMIT 5
