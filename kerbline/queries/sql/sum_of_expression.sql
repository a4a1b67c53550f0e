-- uses: labelled_gold
SELECT
    zip_code, sum(injured + killed)::BIGINT AS casualties, sum(injured + killed) / sum(total_accidents) AS severity_rate
FROM labelled_gold
GROUP BY ALL
