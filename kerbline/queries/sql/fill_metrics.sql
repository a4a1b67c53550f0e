-- uses: reports
SELECT collision_id, COLUMNS('number_of_.*') FROM reports
