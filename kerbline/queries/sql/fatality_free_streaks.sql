-- uses: crashes
WITH fatal AS (
    SELECT DISTINCT zip_code, date FROM crashes WHERE killed > 0
), zips AS (
    SELECT zip_code, count(DISTINCT date) FILTER (killed > 0) AS fatal_days
    FROM crashes WHERE zip_code IS NOT NULL GROUP BY zip_code
), grid AS (
    SELECT zip_code, unnest((SELECT generate_series(min(date), max(date), INTERVAL 1 DAY) FROM crashes))::DATE AS date
    FROM zips
), safe AS (
    SELECT *, date - (row_number() OVER (PARTITION BY zip_code ORDER BY date))::INTEGER AS run
    FROM grid ANTI JOIN fatal USING (zip_code, date)
), runs AS (
    SELECT zip_code, min(date) AS first_day, max(date) AS last_day, count(*)::INTEGER AS days
    FROM safe GROUP BY zip_code, run
)
SELECT
    zip_code, fatal_days,
    coalesce(max(days), 0) AS longest_days,
    first(first_day ORDER BY days DESC, first_day) AS longest_start,
    coalesce(max(days) FILTER (last_day = (SELECT max(date) FROM crashes)), 0) AS current_days
FROM zips LEFT JOIN runs USING (zip_code)
GROUP BY zip_code, fatal_days
