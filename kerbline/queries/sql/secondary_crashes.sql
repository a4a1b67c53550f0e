-- uses: close_reports
SELECT
    collision_id, other_id AS primary_id, minutes_after, distance_m,
    count(*) OVER (PARTITION BY collision_id) AS candidates
FROM close_reports
WHERE minutes_after >= 1 AND distance_m <= 200
QUALIFY row_number() OVER (PARTITION BY collision_id ORDER BY minutes_after, other_id) = 1
