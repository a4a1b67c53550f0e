-- uses: crashes, weather_days
WITH counted AS (
    SELECT
        coalesce(weather_condition, 'Unknown') AS weather_condition,
        nullif(lower(regexp_replace(contributing_factor_vehicle_1, '^[\s\pZ\v\x85]+|[\s\pZ\v\x85]+$', '', 'g')), '')
            AS factor,
        count(*) AS crashes
    FROM crashes LEFT JOIN weather_days USING (date)
    WHERE year >= 2020
    GROUP BY ALL
)
SELECT
    *,
    crashes / sum(crashes) OVER (PARTITION BY weather_condition) AS share,
    share / (sum(crashes) OVER (PARTITION BY factor) / sum(crashes) OVER ()) AS lift
FROM counted
