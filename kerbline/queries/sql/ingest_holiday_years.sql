-- uses: feed_answers
SELECT
    item ->> 'date' AS date,
    item ->> 'localName' AS local_name,
    item ->> 'name' AS name,
    item ->> 'countryCode' AS country_code,
    (item ->> 'fixed')::BOOLEAN AS is_fixed,
    (item ->> 'global')::BOOLEAN AS is_global,
    (item -> 'counties')::VARCHAR[] AS counties,
    (item ->> 'launchYear')::INTEGER AS launch_year,
    (item -> 'types')::VARCHAR[] AS types
FROM (SELECT unnest(items) AS item FROM feed_answers WHERE country_code = 'US' AND feed_year BETWEEN 2020 AND 2025)
