-- uses: labelled_gold
SELECT
    borough, year(date)::INTEGER AS year, weather_condition,
    sum(total_accidents)::BIGINT AS total_accidents, sum(injured)::BIGINT AS injured, sum(killed)::BIGINT AS killed,
    count(DISTINCT date) AS dates
FROM labelled_gold
GROUP BY CUBE (borough, year, weather_condition)
HAVING count(*) > 0
