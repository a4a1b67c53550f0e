-- uses: reports
WITH written AS (
    SELECT DISTINCT ON (collision_id)
        casualties > 0 AS hurts, contributing_factor_vehicle_1 AS cause, list_value(*COLUMNS('vehicle_type_.*')) AS codes
    FROM reports
), cleaned AS (
    SELECT
        hurts,
        [nullif(lower(regexp_replace(text, '^[\s\pZ\v\x85]+|[\s\pZ\v\x85]+$', '', 'g')), '') FOR text IN [cause] || codes] AS texts
    FROM written
), involved AS (
    SELECT hurts, texts[1] AS factor, [text FOR text IN texts[2:] IF text IS NOT NULL] AS types FROM cleaned
), strata AS (
    SELECT
        vehicle_type, count(*) AS n,
        count(*) FILTER (hurts AND vehicle_type IN types) AS a, count(*) FILTER (NOT hurts AND vehicle_type IN types) AS b,
        count(*) FILTER (hurts) - a AS c, count(*) FILTER (NOT hurts) - b AS d
    FROM involved, (SELECT DISTINCT unnest(types) AS vehicle_type FROM involved AS everything)
    GROUP BY vehicle_type, factor, len(types)
)
SELECT
    vehicle_type, sum(a + b)::BIGINT AS crashes, sum(a)::BIGINT AS casualty_crashes,
    sum(a * d / n) / nullif(sum(b * c / n), 0) AS odds_ratio
FROM strata
GROUP BY vehicle_type
