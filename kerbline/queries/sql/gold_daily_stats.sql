-- uses: enrich_collisions
SELECT
    date, borough, zip_code, is_weekend, holiday_name,
    high_impact_holiday, partial_impact_holiday, low_impact_holiday,
    has_rain, has_snow, is_foggy, max_temp, min_temp,
    count(*) AS total_accidents,
    sum(COLUMNS('number_of_.*'))::BIGINT
FROM enrich_collisions
GROUP BY ALL
ORDER BY date
