-- The non-empty lines of the complete exports with their cells, which are null if the quoting is broken.
WITH files AS (
    SELECT fetch_id, regexp_split_to_array(regexp_replace(content, '^\x{FEFF}', ''), '\r?\n') AS texts
    FROM collision_exports
    WHERE completed
), numbered AS (
    SELECT fetch_id, generate_subscripts(texts, 1) AS line_no, unnest(texts) AS line FROM files
)
SELECT fetch_id, line_no, CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)*') THEN [
    if(cell[1] = '"', replace(cell[2:-3], '""', '"'), left(cell, -1))
    FOR cell IN regexp_extract_all(line || ',', '("([^"]|"")*"|[^",]*),')
] END AS cells
FROM numbered
WHERE line <> ''
