WITH attempts AS (
    SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY fetched_at, fetch_id) AS attempt
    FROM collision_exports
), marked AS (
    SELECT *, min(attempt) FILTER (completed AND content IS NOT NULL) OVER (PARTITION BY file_name) AS landed
    FROM attempts
)
SELECT
    file_name,
    max(fetch_id) FILTER (attempt = landed) AS landed_fetch_id,
    count(*) FILTER (landed IS NULL OR attempt < landed) AS failed_attempts,
    count(*) FILTER (attempt > landed) AS skipped_attempts,
    max(len([line FOR line IN regexp_split_to_array(content, '\r?\n')[2:] IF line <> '']))
        FILTER (attempt = landed) AS data_lines
FROM marked
GROUP BY file_name
