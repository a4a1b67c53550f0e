-- Gold with short names for the persons counts and with its weather label.
-- uses: gold_daily_stats
SELECT
    *,
    number_of_persons_injured AS injured,
    number_of_persons_killed AS killed,
    CASE WHEN has_snow THEN 'Snow' WHEN has_rain THEN 'Rain' WHEN is_foggy THEN 'Fog' ELSE 'Clear' END
        AS weather_condition
FROM gold_daily_stats
