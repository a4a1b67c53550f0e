-- uses: crashes, silver_holidays, weather_days
WITH calendar AS (
    SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM crashes WHERE year >= 2020
), totals AS (
    SELECT
        date, count(collision_id) AS crashes,
        coalesce(sum(injured), 0)::BIGINT AS injured, coalesce(sum(killed), 0)::BIGINT AS killed
    FROM calendar LEFT JOIN crashes USING (date) GROUP BY date
)
SELECT
    t.*,
    isodow(date) >= 6 AS is_weekend,
    EXISTS (SELECT 1 FROM silver_holidays h WHERE h.date = t.date) AS is_holiday,
    max_temp, precipitation_mm, coalesce(weather_condition, 'Unknown') AS weather_condition
FROM totals t LEFT JOIN weather_days USING (date)
