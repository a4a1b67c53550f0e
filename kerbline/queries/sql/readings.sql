-- The main station's and the network's rows from 2020 on, in metric units.
WITH raw AS (
    SELECT true AS is_main, * FROM weather_raw
    UNION ALL BY NAME
    SELECT DISTINCT false AS is_main, * FROM station_weather
), trimmed AS (
    SELECT
        is_main, station, latitude, longitude, try_cast(date AS DATE) AS date,
        regexp_replace(COLUMNS('^(tmax|tmin|prcp|snow|wt01|wt02)$'), '^[\s\pZ\v\x85]+|[\s\pZ\v\x85]+$', '', 'g')
    FROM raw
    WHERE date >= '2020-01-01' AND regexp_full_match(date, '\d{4}-\d\d-\d\d') AND try_cast(date AS DATE) IS NOT NULL
), numbers AS (
    SELECT
        *,
        try_cast(regexp_extract(COLUMNS('^(tmax|tmin|prcp|snow)$'), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d{1,2})?$')
            AS DOUBLE) AS '\1_value'
    FROM trimmed
)
SELECT
    is_main, station, latitude, longitude, date,
    round(tmax_value / 10, 1) AS temp_max_c,
    round(tmin_value / 10, 1) AS temp_min_c,
    prcp_value / 10 AS precipitation_mm,
    snow_value AS snow_mm,
    coalesce(regexp_full_match(wt01, '\+?0*1') OR regexp_full_match(wt02, '\+?0*1'), false) AS is_foggy,
    coalesce(prcp_value > 0, false) AS has_rain,
    coalesce(snow_value > 0, false) AS has_snow,
    year(date)::INTEGER AS year,
    month(date)::INTEGER AS month,
    list_count([tmax, tmin, prcp, snow]) = list_count([tmax_value, tmin_value, prcp_value, snow_value]) AS readable
FROM numbers
