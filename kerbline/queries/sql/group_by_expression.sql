-- uses: labelled_gold
SELECT date_trunc('month', date)::DATE AS month_start, weather_condition, sum(total_accidents)::BIGINT AS total_accidents
FROM labelled_gold
GROUP BY ALL
