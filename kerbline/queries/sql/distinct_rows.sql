SELECT DISTINCT borough, list_value(*COLUMNS('contributing_factor_.*')) AS factors FROM collisions_raw
