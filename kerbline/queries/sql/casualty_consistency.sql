-- uses: parsed_reports
WITH outcomes AS (
    SELECT collision_id, 'injured' AS outcome, date, list_value(*COLUMNS('_injured$')) AS counts FROM parsed_reports
    UNION
    SELECT collision_id, 'killed', date, list_value(*COLUMNS('_killed$')) FROM parsed_reports
)
SELECT
    collision_id, outcome, date,
    coalesce(counts[1], 0)::BIGINT AS persons,
    coalesce(list_sum(counts[2:]), 0)::BIGINT AS road_users,
    list_count(counts) < 4 AS has_unreadable
FROM outcomes
WHERE date IS NOT NULL AND persons <> road_users
