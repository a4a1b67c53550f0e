-- Every raw crash row with its borough and counts filled in.
-- uses: parsed_reports
WITH filled AS (
    SELECT
        COLUMNS(lambda name: name NOT LIKE 'number_of_%' AND name <> 'borough'),
        coalesce(COLUMNS('number_of_.*'), 0),
        coalesce(borough, 'UNKNOWN') AS borough
    FROM parsed_reports
)
SELECT
    *,
    number_of_persons_injured AS injured,
    number_of_persons_killed AS killed,
    number_of_persons_injured::BIGINT + number_of_persons_killed AS casualties,
    isodow(date) >= 6 AS is_weekend,
    year(date)::INTEGER AS year,
    month(date)::INTEGER AS month
FROM filled
