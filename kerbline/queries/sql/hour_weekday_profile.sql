-- uses: crashes
SELECT *, crashes / sum(crashes) OVER (PARTITION BY borough) AS share
FROM (
    SELECT
        borough, isodow(date)::INTEGER AS weekday, hour(time_of_day)::INTEGER AS hour,
        count(*) AS crashes, sum(casualties)::BIGINT AS casualties, avg(casualties) AS severity_rate
    FROM crashes GROUP BY ALL
)
