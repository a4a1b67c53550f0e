-- uses: enrich_collisions
SELECT borough, zip_code, count(*) AS total_crashes FROM enrich_collisions GROUP BY ALL ORDER BY total_crashes DESC
