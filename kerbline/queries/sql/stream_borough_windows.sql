-- uses: crashes
SELECT
    borough, window_start, window_start + INTERVAL 3 HOUR AS window_end,
    count(*) AS crashes, sum(casualties)::BIGINT AS casualties
FROM (
    SELECT borough, casualties, date_trunc('hour', moment) - to_hours(unnest([0, 1, 2])) AS window_start
    FROM crashes WHERE moment IS NOT NULL
)
GROUP BY ALL
