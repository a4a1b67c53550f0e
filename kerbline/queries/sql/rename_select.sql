SELECT crash_date, crash_time, borough, zip_code, COLUMNS('number_of_.*'), contributing_factor_vehicle_1
FROM collisions_raw
