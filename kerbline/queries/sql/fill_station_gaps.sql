-- uses: silver_station_weather
WITH calendar AS (
    SELECT station, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM silver_station_weather GROUP BY station
)
SELECT c.station, c.date, arg_max(s.temp_max_c, s.date) AS temp_max_c, max(s.date) AS measured_on
FROM calendar c
LEFT JOIN (SELECT * FROM silver_station_weather WHERE temp_max_c IS NOT NULL) s
    ON s.station = c.station AND s.date BETWEEN c.date - 3 AND c.date
GROUP BY ALL
