-- Every raw crash row with its date, moment and counts read; whatever is unreadable is null.
WITH parsed AS (
    SELECT
        COLUMNS(lambda name: name NOT LIKE 'number_of_%'),
        try_cast(regexp_extract(COLUMNS('number_of_.*'), '^[\s\pZ\v\x85]*([+-]?\d+)[\s\pZ\v\x85]*$', 1) AS INTEGER),
        CASE WHEN regexp_full_match(crash_date, '\d{1,2}/\d{1,2}/\d{4}') AND crash_date NOT LIKE '%0000'
            THEN try_strptime(crash_date, '%m/%d/%Y')::DATE END AS date,
        CASE WHEN regexp_full_match(crash_time, '([01]?\d|2[0-3]):[0-5]\d')
            THEN try_strptime(crash_time, '%H:%M')::TIME END AS time_of_day
    FROM collisions_raw
)
SELECT
    *,
    date + time_of_day AS moment,
    coalesce(abs(latitude) <= 90 AND abs(longitude) <= 180 AND (latitude <> 0 OR longitude <> 0), false) AS located
FROM parsed
