-- uses: unique_crashes
WITH daily AS (
    SELECT zip_code, date, count(*) AS crashes FROM unique_crashes WHERE zip_code IS NOT NULL GROUP BY ALL
), compared AS (
    SELECT d.*, coalesce(sum(p.crashes), 0) AS total, coalesce(sum(p.crashes * p.crashes), 0) AS squares
    FROM daily d LEFT JOIN daily p ON p.zip_code = d.zip_code AND p.date BETWEEN d.date - 28 AND d.date - 1
    WHERE d.crashes >= 5 AND d.date >= (SELECT min(date) + 28 FROM daily)
    GROUP BY ALL
)
SELECT zip_code, date, crashes, total / 28 AS baseline_mean, sqrt(28 * squares - total * total) / 28 AS baseline_sd
FROM compared
WHERE 28 * crashes > total AND (28 * crashes - total) * (28 * crashes - total) > 16 * (28 * squares - total * total)
