-- uses: parsed_reports
SELECT
    published_at::DATE AS published_on,
    count(*) AS row_count,
    count(*) FILTER (date IS NULL) AS undated_rows,
    count(*) FILTER (borough IS NULL) AS unplaced_rows,
    count(*) FILTER (published_at::DATE - date > 30) AS late_rows,
    if(undated_rows > 0, 'warn', 'ok') AS status
FROM parsed_reports
GROUP BY published_on
