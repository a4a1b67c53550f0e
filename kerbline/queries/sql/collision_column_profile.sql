WITH counted AS (
    SELECT column_name, value, count(collision_id) AS n
    FROM (
        SELECT
            collision_id, crash_date, crash_time, borough, zip_code,
            COLUMNS('number_of_.*'), contributing_factor_vehicle_1
        FROM collisions_raw
        UNION ALL BY NAME
        SELECT NULL AS collision_id
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE collision_id)))
    GROUP BY ALL
)
SELECT
    column_name,
    sum(n)::BIGINT AS row_count,
    coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS null_count,
    coalesce(sum(n) FILTER (regexp_full_match(value, '[\s\pZ\v\x85]*')), 0)::BIGINT AS blank_count,
    count(value) AS distinct_count,
    max(length(value))::INTEGER AS max_length,
    first(value ORDER BY n DESC, value) FILTER (value IS NOT NULL) AS top_value,
    coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_count
FROM counted
GROUP BY column_name
