-- uses: gold_daily_stats
SELECT holiday_name, accidents / gold_rows AS avg_accidents
FROM (SELECT holiday_name, sum(total_accidents) AS accidents, count(*) AS gold_rows FROM gold_daily_stats GROUP BY ALL)
WHERE gold_rows > 1 AND holiday_name <> 'Non-Holiday'
