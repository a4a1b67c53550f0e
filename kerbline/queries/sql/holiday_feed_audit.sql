-- uses: feed_answers
SELECT
    request_path, country_code, feed_year, outcome,
    len(items) AS records,
    len(list_distinct([item ->> 'date' FOR item IN items])) AS holiday_dates
FROM feed_answers
