-- uses: close_reports
WITH RECURSIVE links AS (
    SELECT unnest([collision_id, other_id]) AS a, unnest([other_id, collision_id]) AS b
    FROM close_reports
    WHERE collision_id <> other_id AND minutes_after <= 10 AND distance_m <= 25 AND same_vehicle
), reached AS (
    SELECT a, b FROM links
    UNION
    SELECT reached.a, links.b FROM reached JOIN links ON links.a = reached.b
)
SELECT a AS collision_id, min(b) AS group_id, count(*) AS group_size FROM reached GROUP BY a
