-- uses: labelled_gold
SELECT
    borough,
    CASE WHEN high_impact_holiday THEN 'High' WHEN partial_impact_holiday THEN 'Partial'
        WHEN low_impact_holiday THEN 'Low' WHEN holiday_name = 'Non-Holiday' THEN 'Regular Day'
        ELSE 'Unclassified' END AS tier,
    count(DISTINCT date) AS dates,
    sum(total_accidents)::BIGINT AS total_accidents,
    sum(total_accidents) / count(DISTINCT date) AS accidents_per_date,
    sum(injured + killed) / sum(total_accidents) AS severity_rate
FROM labelled_gold
GROUP BY ALL
