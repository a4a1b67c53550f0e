WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, (generate_subscripts(parts, 1) - 1)::INTEGER AS number
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
), runs AS (
    SELECT doc_id, number, list(line) OVER three AS run, list(number) OVER three AS numbers
    FROM lines
    WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
    WINDOW three AS (PARTITION BY doc_id ORDER BY number ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)
), later_runs AS (
    SELECT doc_id, numbers FROM runs
    WHERE len(run) = 3
    QUALIFY row_number() OVER (PARTITION BY run ORDER BY doc_id, number) > 1
), short_runs AS (
    SELECT doc_id, number, run[:size] AS run, numbers[:size] AS numbers
    FROM runs, (VALUES (1), (2)) AS sizes(size)
    WHERE len(runs.run) >= size
), later_short_runs AS (
    SELECT doc_id, numbers FROM short_runs
    QUALIFY row_number() OVER (PARTITION BY run ORDER BY doc_id, number) > 1
        AND (length(array_to_string(run, '')) >= 20 OR count(*) OVER (PARTITION BY run) >= 3)
), removed AS (
    SELECT DISTINCT doc_id, unnest(numbers) AS number, true AS is_removed
    FROM (SELECT * FROM later_runs UNION ALL SELECT * FROM later_short_runs)
)
SELECT
    doc_id, count(is_removed) AS n_removed_lines,
    coalesce(list(number ORDER BY number) FILTER (is_removed), []) AS removed_lines,
    CASE WHEN documents.text IS NOT NULL
        THEN coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (is_removed IS NULL), '')
    END AS text
FROM documents LEFT JOIN lines USING (doc_id) LEFT JOIN removed USING (doc_id, number)
GROUP BY doc_id, documents.text
