-- uses: join_weather
SELECT collision_id, date, temp_max_c, temp_min_c, coalesce(COLUMNS('has_rain|has_snow|is_foggy'), false)
FROM join_weather
