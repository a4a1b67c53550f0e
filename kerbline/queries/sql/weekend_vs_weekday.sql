-- uses: labelled_gold
SELECT
    if(is_weekend, 'Weekend', 'Weekday') AS day_type,
    avg(total_accidents) AS avg_accidents,
    avg(injured) AS avg_injuries,
    sum(injured + killed) / sum(total_accidents) AS severity_rate
FROM labelled_gold
GROUP BY ALL
