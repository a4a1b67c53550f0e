-- uses: holiday_vs_regular, borough_severity, monthly_trend, top_holidays, weekend_vs_weekday, weather_impact
SELECT 'gold_data' AS report, count(*) AS row_count FROM gold_daily_stats
UNION ALL SELECT 'holiday_vs_regular', count(*) FROM holiday_vs_regular
UNION ALL SELECT 'borough_severity', count(*) FROM borough_severity
UNION ALL SELECT 'monthly_trend', count(*) FROM monthly_trend
UNION ALL SELECT 'top_holidays', count(*) FROM top_holidays
UNION ALL SELECT 'weekend_vs_weekday', count(*) FROM weekend_vs_weekday
UNION ALL SELECT 'weather_impact', count(*) FROM weather_impact
