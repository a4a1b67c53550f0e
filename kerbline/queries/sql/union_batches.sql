SELECT collision_id, crash_date, published_at FROM collisions_raw
UNION ALL BY NAME
SELECT update_id, crash_date, collision_id FROM collision_updates
