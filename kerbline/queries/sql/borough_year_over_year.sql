-- uses: crashes
WITH counted AS (
    SELECT borough, make_date(year, month, 1) AS month_start, count(*) AS n, sum(killed) AS killed
    FROM crashes GROUP BY ALL
), grid AS (
    SELECT
        borough,
        unnest((SELECT generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH) FROM counted))::DATE
            AS month_start
    FROM (SELECT DISTINCT borough FROM counted)
), dense AS (
    SELECT borough, month_start, coalesce(n, 0) AS crashes, coalesce(killed, 0) AS killed
    FROM grid LEFT JOIN counted USING (borough, month_start)
)
SELECT
    m.borough, m.month_start, m.crashes, p.crashes AS prior_year_crashes,
    m.crashes / nullif(p.crashes, 0) AS growth_ratio,
    (sum(m.crashes) OVER year_to_date)::BIGINT AS ytd_crashes,
    (sum(m.killed) OVER year_to_date)::BIGINT AS ytd_killed
FROM dense m LEFT JOIN dense p ON p.borough = m.borough AND p.month_start = m.month_start - INTERVAL 1 YEAR
WINDOW year_to_date AS (PARTITION BY m.borough, year(m.month_start) ORDER BY m.month_start)
