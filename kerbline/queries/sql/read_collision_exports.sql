-- uses: export_records
SELECT
    fetch_id,
    try_cast(regexp_extract(collision_id, '^[\s\pZ\v\x85]*([+-]?\d+)[\s\pZ\v\x85]*$', 1) AS BIGINT)
        AS collision_id,
    crash_date, crash_time, borough, zip_code,
    try_cast(regexp_extract(COLUMNS('number_of_.*'), '^[\s\pZ\v\x85]*([+-]?\d+)[\s\pZ\v\x85]*$', 1) AS INTEGER),
    contributing_factor_vehicle_1
FROM export_records
