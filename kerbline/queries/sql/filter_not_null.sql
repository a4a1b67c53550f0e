SELECT collision_id, crash_date FROM collisions_raw WHERE crash_date IS NOT NULL
