-- uses: gold_daily_stats
SELECT * FROM gold_daily_stats WHERE borough <> 'UNKNOWN' AND holiday_name <> 'Non-Holiday'
