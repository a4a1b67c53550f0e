-- uses: gold_daily_stats
SELECT count(*) AS row_count FROM gold_daily_stats
