-- uses: weekend_vs_weekday
SELECT day_type, 'avg_accidents' AS "Metric", avg_accidents AS "Count" FROM weekend_vs_weekday
UNION ALL
SELECT day_type, 'avg_injuries', avg_injuries FROM weekend_vs_weekday
