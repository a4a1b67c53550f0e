-- uses: reports
SELECT DISTINCT collision_id, published_at, date, borough, zip_code, injured, killed FROM reports
