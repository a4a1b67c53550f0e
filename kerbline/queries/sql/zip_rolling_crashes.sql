-- uses: crashes
WITH daily AS (
    SELECT zip_code, date, count(*) AS crashes, sum(injured) AS injured FROM crashes GROUP BY ALL
)
SELECT
    d.zip_code, d.date, d.crashes,
    (sum(p.crashes) FILTER (p.date > d.date - 7))::BIGINT AS crashes_7d,
    sum(p.crashes)::BIGINT AS crashes_28d,
    sum(p.injured)::BIGINT AS injured_28d
FROM daily d JOIN daily p ON p.zip_code = d.zip_code AND p.date BETWEEN d.date - 27 AND d.date
GROUP BY ALL
