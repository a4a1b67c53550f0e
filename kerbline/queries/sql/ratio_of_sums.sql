-- uses: labelled_gold
SELECT zip_code, (sum(injured) + sum(killed)) / sum(total_accidents) AS severity_rate FROM labelled_gold GROUP BY ALL
