-- uses: crashes
WITH summed AS (
    SELECT
        borough, year,
        unnest(['pedestrian', 'cyclist', 'motorist']) AS road_user,
        unnest([sum(number_of_pedestrians_injured), sum(number_of_cyclist_injured), sum(number_of_motorist_injured)])
            ::BIGINT AS injured,
        unnest([sum(number_of_pedestrians_killed), sum(number_of_cyclist_killed), sum(number_of_motorist_killed)])
            ::BIGINT AS killed
    FROM crashes GROUP BY borough, year
)
SELECT
    *,
    (injured + killed) / nullif(sum(injured + killed) OVER (PARTITION BY borough, year), 0) AS casualty_share,
    killed / nullif(injured + killed, 0) AS fatality_rate
FROM summed
