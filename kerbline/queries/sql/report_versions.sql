-- Every version of every report once, numbered in order.
-- uses: reports
WITH amendments AS (
    SELECT
        collision_id, update_id, updated_at AS version_at, change_type = 'delete' AS is_deleted,
        crash_date, crash_time, coalesce(borough, 'UNKNOWN') AS borough, zip_code,
        coalesce(try_cast(regexp_extract(COLUMNS('number_of_.*'), '^[\s\pZ\v\x85]*([+-]?\d+)[\s\pZ\v\x85]*$', 1)
            AS INTEGER), 0),
        contributing_factor_vehicle_1,
        CASE WHEN regexp_full_match(crash_date, '\d{1,2}/\d{1,2}/\d{4}') AND crash_date NOT LIKE '%0000'
            THEN try_strptime(crash_date, '%m/%d/%Y')::DATE END AS date
    FROM collision_updates
), versions AS (
    SELECT * FROM amendments
    UNION
    SELECT
        collision_id, NULL, published_at, false, crash_date, crash_time, borough, zip_code,
        COLUMNS('number_of_.*'), contributing_factor_vehicle_1, date
    FROM reports
)
SELECT *, (row_number() OVER in_order)::INTEGER AS version_no, lead(version_at) OVER in_order AS valid_to
FROM versions
WINDOW in_order AS (PARTITION BY collision_id ORDER BY version_at, update_id NULLS FIRST)
