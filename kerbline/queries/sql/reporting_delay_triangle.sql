-- uses: unique_crashes
WITH counted AS (
    SELECT
        make_date(year, month, 1) AS month_start,
        date_diff('month', date, published_at::DATE)::INTEGER AS lag_months,
        count(*) AS crashes
    FROM unique_crashes GROUP BY ALL
)
SELECT
    *,
    (sum(crashes) OVER (PARTITION BY month_start ORDER BY lag_months))::BIGINT AS known_crashes,
    known_crashes / sum(crashes) OVER (PARTITION BY month_start) AS known_share
FROM counted
