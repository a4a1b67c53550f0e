-- uses: parsed_reports
WITH placed AS (
    SELECT DISTINCT
        collision_id, borough, zip_code,
        CASE WHEN located THEN [floor(latitude * 200), floor(longitude * 200)] END AS cell
    FROM parsed_reports
), areas AS (
    SELECT cell, zip_code, borough, count(*) AS donors
    FROM placed
    WHERE cell IS NOT NULL AND borough IS NOT NULL AND regexp_full_match(zip_code, '\d{5}')
    GROUP BY cell, zip_code, borough
    QUALIFY row_number() OVER (PARTITION BY cell ORDER BY count(*) DESC, zip_code, borough) = 1
)
SELECT
    collision_id,
    coalesce(p.borough, a.borough, 'UNKNOWN') AS borough,
    coalesce(p.zip_code, a.zip_code) AS zip_code,
    coalesce(donors, 0) AS donors
FROM placed p LEFT JOIN areas a USING (cell)
WHERE p.borough IS NULL OR p.zip_code IS NULL
