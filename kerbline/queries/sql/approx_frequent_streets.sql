SELECT
    upper(trim(regexp_replace(on_street_name, '[\s\pZ\v\x85]+', ' ', 'g'))) AS street,
    count(*) AS crashes,
    (sum(count(*)) OVER ())::BIGINT AS total_crashes
FROM collisions_raw
WHERE street <> ''
GROUP BY street
QUALIFY 200 * crashes >= total_crashes
