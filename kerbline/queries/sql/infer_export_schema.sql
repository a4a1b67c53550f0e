-- uses: export_lines
WITH headers AS (
    SELECT fetch_id, generate_subscripts(cells, 1)::INTEGER AS column_no, unnest(cells) AS column_name
    FROM export_lines WHERE line_no = 1
), lines AS (
    SELECT *, row_number() OVER (PARTITION BY fetch_id ORDER BY line_no) AS data_line
    FROM export_lines WHERE line_no > 1
), kinds AS (
    SELECT
        fetch_id, column_no, column_name, data_line,
        regexp_replace(nullif(cells[column_no], ''), '^[\s\pZ\v\x85]+|[\s\pZ\v\x85]+$', '', 'g') AS cell,
        CASE
            WHEN regexp_full_match(cell, '[+-]?\d+') AND try_cast(cell AS BIGINT) IS NOT NULL THEN 1
            WHEN regexp_full_match(cell, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN 2
            WHEN cell IS NOT NULL THEN 3 END AS kind
    FROM headers LEFT JOIN lines USING (fetch_id)
), chosen AS (
    SELECT *, coalesce(max(kind) FILTER (data_line <= 10000) OVER (PARTITION BY fetch_id, column_no), 3) AS widest
    FROM kinds
)
SELECT
    fetch_id, column_no, column_name,
    ['bigint', 'double', 'string'][widest] AS inferred_type,
    count(data_line) FILTER (kind IS NULL OR kind > widest) AS null_cells
FROM chosen
GROUP BY ALL
