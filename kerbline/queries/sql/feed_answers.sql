-- Each holiday response with its outcome and, if usable, its records.
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS document FROM holiday_responses
), classified AS (
    SELECT *, CASE
        WHEN http_status IS NULL THEN 'no_response'
        WHEN http_status >= 400 THEN 'http_error'
        WHEN json_type(document) IS DISTINCT FROM 'ARRAY' THEN 'bad_json'
        WHEN json_array_length(document) = 0 THEN 'empty'
        WHEN list_distinct(json_type(document, '$[*]')) <> ['OBJECT'] THEN 'bad_json'
        ELSE 'ok' END AS outcome
    FROM parsed
)
SELECT *, CASE WHEN outcome = 'ok' THEN json_extract(document, '$[*]') ELSE [] END AS items FROM classified
