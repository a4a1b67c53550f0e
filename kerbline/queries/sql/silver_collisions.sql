-- uses: crashes
SELECT
    crash_date, crash_time, borough, zip_code, COLUMNS('number_of_.*'), contributing_factor_vehicle_1,
    date, is_weekend, year, month
FROM crashes
