-- uses: join_holidays
SELECT types, count(*) AS crashes FROM join_holidays GROUP BY types
