-- uses: daily_city_series
SELECT
    dimension, label, count(*) AS days, avg(crashes) AS avg_crashes, avg(injured) AS avg_injured,
    sum(injured + killed) / nullif(sum(crashes), 0) AS severity_rate
FROM (
    SELECT
        *,
        unnest(['holiday', 'weekend', 'weather']) AS dimension,
        unnest([if(is_holiday, 'Holiday', 'Regular Day'), if(is_weekend, 'Weekend', 'Weekday'), weather_condition])
            AS label
    FROM daily_city_series
)
GROUP BY ALL
