-- uses: unique_crashes, silver_holidays, weather_days
WITH holiday_days AS (
    SELECT date, list_sort(list_distinct(list(holiday_name))) AS names, flatten(list(types)) AS tags
    FROM silver_holidays GROUP BY date
)
SELECT
    date, borough, zip_code,
    coalesce(names, []) AS holiday_names,
    coalesce(list_has_any(tags, ['Public', 'Bank']), false) AS high_impact_holiday,
    coalesce(list_has_any(tags, ['School', 'Authorities']), false) AS partial_impact_holiday,
    coalesce(list_has_any(tags, ['Optional', 'Observance']), false) AS low_impact_holiday,
    coalesce(has_rain, false) AS has_rain,
    coalesce(has_snow, false) AS has_snow,
    coalesce(is_foggy, false) AS is_foggy,
    max_temp, min_temp,
    count(*) AS total_accidents,
    sum(COLUMNS('number_of_.*'))::BIGINT
FROM unique_crashes LEFT JOIN holiday_days USING (date) LEFT JOIN weather_days USING (date)
WHERE year >= 2020
GROUP BY ALL
