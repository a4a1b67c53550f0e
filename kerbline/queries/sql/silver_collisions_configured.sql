-- uses: unique_crashes
SELECT
    collision_id, c.crash_date, c.borough, c.on_street_name AS street, injured, killed,
    raw.number_of_cyclist_injured AS cyclists_injured, date, is_weekend, year, month
FROM collisions_raw raw JOIN unique_crashes c USING (collision_id)
