SELECT *, if(null_count > 0, 'warn', 'ok') AS status
FROM (
    SELECT 'collisions_raw', 'crash_date', count(*), count(*) - count(crash_date) FROM collisions_raw
    UNION ALL SELECT 'holidays_raw', 'date', count(*), count(*) - count(date) FROM holidays_raw
    UNION ALL SELECT 'weather_raw', 'date', count(*), count(*) - count(date) FROM weather_raw
) AS counts(source, critical_column, row_count, null_count)
