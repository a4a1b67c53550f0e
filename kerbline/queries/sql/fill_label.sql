SELECT collision_id, borough, coalesce(borough, 'UNKNOWN') AS filled FROM collisions_raw
