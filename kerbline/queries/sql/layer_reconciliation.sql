-- uses: reports, gold_daily_stats
WITH raw AS (
    SELECT
        year, count(*) AS raw_rows, count(*) - count(DISTINCT collision_id) AS repeated_rows,
        count(date) AS silver_rows, count(*) FILTER (year < 2020) AS cut_off_rows
    FROM reports GROUP BY year
), gold AS (
    SELECT year(date)::INTEGER AS year, count(*) AS cells, sum(total_accidents)::BIGINT AS accidents
    FROM gold_daily_stats GROUP BY ALL
)
SELECT
    raw.*,
    coalesce(accidents, 0) - silver_rows + cut_off_rows AS added_by_joins,
    coalesce(cells, 0) AS gold_rows,
    coalesce(accidents, 0) AS gold_accidents
FROM raw LEFT JOIN gold USING (year)
