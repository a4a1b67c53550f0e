-- uses: gold_daily_stats
SELECT borough, year(date)::INTEGER AS year, count(*) AS gold_rows, sum(total_accidents)::BIGINT AS total_accidents
FROM gold_daily_stats
GROUP BY ALL
