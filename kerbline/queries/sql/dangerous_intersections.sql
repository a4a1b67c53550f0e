-- uses: unique_crashes
WITH named AS (
    SELECT date, casualties, upper(trim(regexp_replace(COLUMNS('(on|cross)_street_name'), '[\s\pZ\v\x85]+', ' ', 'g')))
    FROM unique_crashes
), summed AS (
    SELECT
        least(on_street_name, cross_street_name) AS street_a, greatest(on_street_name, cross_street_name) AS street_b,
        count(*) AS crashes, sum(casualties)::BIGINT AS casualties, max(date) AS last_crash
    FROM named
    WHERE on_street_name <> '' AND cross_street_name <> '' AND on_street_name <> cross_street_name
    GROUP BY ALL
)
SELECT (row_number() OVER (ORDER BY casualties DESC, crashes DESC, street_a, street_b))::INTEGER AS rank, *
FROM summed
QUALIFY rank <= 100
