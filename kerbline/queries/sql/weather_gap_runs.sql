-- uses: crashes
WITH calendar AS (
    SELECT unnest(generate_series(DATE '2020-01-01', max(date), INTERVAL 1 DAY))::DATE AS date FROM crashes
), missing AS (
    SELECT date, date - (row_number() OVER (ORDER BY date))::INTEGER AS run
    FROM calendar c
    WHERE NOT EXISTS (SELECT 1 FROM weather_raw w WHERE w.date = c.date::VARCHAR)
)
SELECT min(date) AS gap_start, max(date) AS gap_end, count(DISTINCT date)::INTEGER AS days, count(collision_id) AS crashes
FROM missing LEFT JOIN crashes USING (date)
GROUP BY run
