-- uses: unique_crashes
WITH gaps AS (
    SELECT zip_code, moment, casualties, moment - lag(moment) OVER (PARTITION BY zip_code ORDER BY moment) AS gap
    FROM unique_crashes WHERE moment IS NOT NULL AND zip_code IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 60 MINUTE) OVER (PARTITION BY zip_code ORDER BY moment) AS burst
    FROM gaps
)
SELECT
    zip_code, min(moment) AS burst_start, max(moment) AS burst_end,
    count(*) AS crashes, sum(casualties)::BIGINT AS casualties
FROM numbered
GROUP BY zip_code, burst
HAVING count(*) >= 3
