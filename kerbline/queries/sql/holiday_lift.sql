-- uses: daily_city_series
WITH targets AS (
    SELECT DISTINCT date AS holiday_date, holiday_name, unnest([-1, 0, 1]) AS offset_days
    FROM silver_holidays WHERE holiday_name IS NOT NULL
)
SELECT
    holiday_date, holiday_name, offset_days, d.crashes,
    count(c.date)::INTEGER AS control_days,
    avg(c.crashes) AS baseline,
    d.crashes / nullif(avg(c.crashes), 0) AS lift
FROM targets
JOIN daily_city_series d ON d.date = holiday_date + offset_days
LEFT JOIN daily_city_series c ON abs(c.date - d.date) IN (7, 14, 21, 28) AND NOT c.is_holiday
GROUP BY holiday_date, holiday_name, offset_days, d.crashes
