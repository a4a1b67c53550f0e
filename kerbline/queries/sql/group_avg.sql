-- uses: labelled_gold
SELECT borough, avg(total_accidents) AS avg_accidents, avg(injured) AS avg_injuries FROM labelled_gold GROUP BY ALL
