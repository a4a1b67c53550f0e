-- uses: unique_crashes
WITH known AS (
    SELECT
        date, published_at::DATE - date AS lag,
        CASE WHEN lag >= 0 THEN (SELECT max(published_at)::DATE FROM unique_crashes) - date END AS age
    FROM unique_crashes
), steps AS (
    SELECT step, count(*) / nullif(count(*) FILTER (lag < step), 0) AS factor
    FROM (SELECT DISTINCT lag AS step FROM known) JOIN known ON lag <= step AND step <= age
    GROUP BY step
), growths AS (
    SELECT age, coalesce(product(factor), 1) AS growth
    FROM (SELECT DISTINCT age FROM known) LEFT JOIN steps ON step > age
    GROUP BY age
)
SELECT
    date_trunc('month', date)::DATE AS month_start,
    count(*) AS known_crashes, sum(growth) AS expected_crashes, count(*) / sum(growth) AS known_share
FROM known JOIN growths ON known.age IS NOT DISTINCT FROM growths.age
GROUP BY ALL
