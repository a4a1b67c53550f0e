-- uses: collision_history
SELECT
    date_trunc('month', valid_from)::DATE AS month_start,
    CASE
        WHEN is_deleted THEN 'withdrawn'
        WHEN version_no = 1 THEN 'first_version'
        WHEN previous.is_deleted THEN 'revived'
        WHEN date IS DISTINCT FROM previous.date THEN 'date_moved'
        WHEN borough <> previous.borough THEN 'borough_moved'
        WHEN injured <> previous.injured OR killed <> previous.killed THEN 'casualties_changed'
        ELSE 'no_reported_figure' END AS kind,
    count(*) AS amendments,
    (sum(coalesce(injured, 0)) - sum(coalesce(previous.injured, 0)))::BIGINT AS added_injured,
    (sum(coalesce(killed, 0)) - sum(coalesce(previous.killed, 0)))::BIGINT AS added_killed
FROM (SELECT *, lag(h) OVER (PARTITION BY collision_id ORDER BY version_no) AS previous FROM collision_history h)
WHERE update_id IS NOT NULL
GROUP BY ALL
