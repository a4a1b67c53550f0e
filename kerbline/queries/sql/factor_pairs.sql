WITH written AS (
    SELECT collision_id, unnest(list_value(*COLUMNS('contributing_factor_.*'))) AS text FROM collisions_raw
), factors AS (
    SELECT DISTINCT collision_id, lower(regexp_replace(text, '^[\s\pZ\v\x85]+|[\s\pZ\v\x85]+$', '', 'g')) AS factor
    FROM written WHERE factor <> ''
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY factor) AS n FROM factors
)
SELECT
    a.factor AS factor_a, b.factor AS factor_b, count(*) AS crashes, a.n AS crashes_a, b.n AS crashes_b,
    count(*) * (SELECT count(DISTINCT collision_id) FROM factors) / (a.n * b.n) AS lift
FROM counted a JOIN counted b ON a.collision_id = b.collision_id AND a.factor < b.factor
GROUP BY a.factor, b.factor, a.n, b.n
HAVING count(*) >= 5
