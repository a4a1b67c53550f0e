-- uses: silver_collisions, silver_holidays, silver_weather
SELECT
    c.*,
    coalesce(h.holiday_name, 'Non-Holiday') AS holiday_name,
    h.types, w.temp_max_c, w.temp_min_c,
    coalesce(w.has_rain, false) AS has_rain,
    coalesce(w.has_snow, false) AS has_snow,
    coalesce(w.is_foggy, false) AS is_foggy,
    coalesce(list_has_any(h.types, ['Public', 'Bank']), false) AS high_impact_holiday,
    coalesce(list_has_any(h.types, ['School', 'Authorities']), false) AS partial_impact_holiday,
    coalesce(list_has_any(h.types, ['Optional', 'Observance']), false) AS low_impact_holiday,
    w.temp_max_c AS max_temp,
    w.temp_min_c AS min_temp
FROM silver_collisions c
LEFT JOIN silver_holidays h ON h.date = c.date
LEFT JOIN silver_weather w ON w.date = c.date
WHERE c.year >= 2020
