-- Every raw station row with its readings and fog codes as numbers.
SELECT
    *,
    try_cast(regexp_extract(COLUMNS('^(tmax|prcp|snow)$'),
        '^[\s\pZ\v\x85]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d{1,2})?)[\s\pZ\v\x85]*$', 1) AS DOUBLE) AS '\1_value',
    try_cast(regexp_extract(COLUMNS('^(wt01|wt02)$'),
        '^[\s\pZ\v\x85]*([+-]?\d+)[\s\pZ\v\x85]*$', 1) AS INTEGER) AS '\1_code'
FROM station_weather
