WITH counted AS (
    SELECT
        zip_code,
        upper(regexp_replace(borough, '^[\s\pZ\v\x85]+|[\s\pZ\v\x85]+$', '', 'g')) AS name,
        count(DISTINCT collision_id) AS n
    FROM collisions_raw
    WHERE regexp_full_match(zip_code, '\d{5}') AND name <> ''
    GROUP BY ALL
)
SELECT
    zip_code, count(*) AS boroughs, first(name ORDER BY n DESC, name) AS main_borough,
    sum(n)::BIGINT AS crashes, (sum(n) - max(n))::BIGINT AS conflicting_crashes
FROM counted
GROUP BY zip_code
HAVING count(*) > 1
