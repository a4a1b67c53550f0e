SELECT count(*) AS row_count FROM collisions_raw
