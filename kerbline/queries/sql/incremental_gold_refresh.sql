-- Gold computed afresh from the merged reports.
-- uses: merge_collision_updates, silver_holidays, silver_weather
SELECT
    c.date, borough, zip_code, is_weekend,
    coalesce(holiday_name, 'Non-Holiday') AS holiday_name,
    coalesce(list_has_any(types, ['Public', 'Bank']), false) AS high_impact_holiday,
    coalesce(list_has_any(types, ['School', 'Authorities']), false) AS partial_impact_holiday,
    coalesce(list_has_any(types, ['Optional', 'Observance']), false) AS low_impact_holiday,
    coalesce(has_rain, false) AS has_rain,
    coalesce(has_snow, false) AS has_snow,
    coalesce(is_foggy, false) AS is_foggy,
    temp_max_c AS max_temp, temp_min_c AS min_temp,
    count(*) AS total_accidents,
    sum(COLUMNS('number_of_.*'))::BIGINT
FROM merge_collision_updates c
LEFT JOIN silver_holidays h ON h.date = c.date
LEFT JOIN silver_weather w ON w.date = c.date
WHERE c.year >= 2020
GROUP BY ALL
