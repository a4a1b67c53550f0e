-- uses: labelled_gold
SELECT
    weather_condition,
    round(10 * sum(total_accidents) / count(*)) / 10 AS avg_accidents,
    round(10 * sum(injured) / count(*)) / 10 AS avg_injuries,
    count(*) AS days_observed
FROM labelled_gold
GROUP BY ALL
ORDER BY avg_accidents DESC
