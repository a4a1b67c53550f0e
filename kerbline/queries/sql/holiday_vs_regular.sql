-- uses: labelled_gold
SELECT
    if(holiday_name = 'Non-Holiday', 'Regular Day', 'Holiday') AS day_type,
    avg(total_accidents) AS avg_accidents,
    avg(injured) AS avg_injuries
FROM labelled_gold
GROUP BY ALL
