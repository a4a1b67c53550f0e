SELECT *, if(null_count = 0, 'ok', 'warn') AS status
FROM (
    SELECT 'collisions_raw', 'crash_date', count(*), count(*) - count(crash_date) FROM collisions_raw
    UNION ALL SELECT 'collisions_raw', 'borough', count(*), count(*) - count(borough) FROM collisions_raw
    UNION ALL SELECT 'collisions_raw', 'zip_code', count(*), count(*) - count(zip_code) FROM collisions_raw
    UNION ALL SELECT 'collisions_raw', 'latitude', count(*), count(*) - count(latitude) FROM collisions_raw
    UNION ALL SELECT 'collision_updates', 'crash_date', count(*), count(*) - count(crash_date) FROM collision_updates
    UNION ALL SELECT 'collision_updates', 'borough', count(*), count(*) - count(borough) FROM collision_updates
    UNION ALL SELECT 'collision_updates', 'zip_code', count(*), count(*) - count(zip_code) FROM collision_updates
    UNION ALL SELECT 'collision_updates', 'latitude', count(*), NULL FROM collision_updates
    UNION ALL SELECT 'station_weather', 'date', count(*), count(*) - count(date) FROM station_weather
    UNION ALL SELECT 'station_weather', 'latitude', count(*), count(*) - count(latitude) FROM station_weather
) AS counts(source, critical_column, row_count, null_count)
