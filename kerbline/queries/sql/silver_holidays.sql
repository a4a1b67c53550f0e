WITH parsed AS (
    SELECT DISTINCT try_cast(date AS DATE) AS date, name AS holiday_name, types
    FROM holidays_raw
    WHERE date IS NULL OR regexp_full_match(date, '\d{4}-\d\d-\d\d') AND try_cast(date AS DATE) IS NOT NULL
)
SELECT *, year(date)::INTEGER AS year, month(date)::INTEGER AS month FROM parsed
