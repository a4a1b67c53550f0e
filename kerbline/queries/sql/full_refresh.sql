-- Gold with the feed's holidays. Crashes pass through CSV, where empty text reads as null.
-- uses: silver_collisions, ingest_holiday_years, silver_weather
SELECT
    c.date, coalesce(nullif(borough, ''), 'UNKNOWN') AS borough, nullif(zip_code, '') AS zip_code, is_weekend,
    coalesce(h.name, 'Non-Holiday') AS holiday_name,
    coalesce(list_has_any(h.types, ['Public', 'Bank']), false) AS high_impact_holiday,
    coalesce(list_has_any(h.types, ['School', 'Authorities']), false) AS partial_impact_holiday,
    coalesce(list_has_any(h.types, ['Optional', 'Observance']), false) AS low_impact_holiday,
    coalesce(has_rain, false) AS has_rain,
    coalesce(has_snow, false) AS has_snow,
    coalesce(is_foggy, false) AS is_foggy,
    temp_max_c AS max_temp, temp_min_c AS min_temp,
    count(*) AS total_accidents,
    sum(COLUMNS('number_of_.*'))::BIGINT
FROM silver_collisions c
LEFT JOIN (SELECT DISTINCT date::DATE AS date, name, types FROM ingest_holiday_years) h ON h.date = c.date
LEFT JOIN silver_weather w ON w.date = c.date
WHERE c.year >= 2020
GROUP BY ALL
