-- uses: unique_crashes
WITH zips AS (
    SELECT
        zip_code, count(*) AS n, avg((casualties > 0)::INTEGER) AS r,
        sum(count(*) FILTER (casualties > 0)) OVER () / sum(count(*)) OVER () AS p
    FROM unique_crashes WHERE zip_code IS NOT NULL GROUP BY zip_code
), learned AS (
    SELECT *, greatest((sum(n * (r - p) ^ 2) OVER () - count(*) OVER () * p * (1 - p)) / sum(n) OVER (), 0) AS v
    FROM zips
)
SELECT zip_code, n AS crashes, r AS raw_rate, p + if(v = 0, 0, v / (v + p * (1 - p) / n)) * (r - p) AS smoothed_rate
FROM learned
