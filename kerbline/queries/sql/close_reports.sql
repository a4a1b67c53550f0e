-- Every pair of located, timed reports at most an hour apart, the later one first.
-- uses: unique_crashes
WITH events AS MATERIALIZED (
    SELECT
        collision_id, moment, latitude, longitude,
        nullif(lower(regexp_replace(vehicle_type_code_1, '^[\s\pZ\v\x85]+|[\s\pZ\v\x85]+$', '', 'g')), '') AS vehicle
    FROM unique_crashes WHERE located AND moment IS NOT NULL
)
SELECT
    a.collision_id, b.collision_id AS other_id, a.vehicle = b.vehicle AS same_vehicle,
    date_diff('minute', b.moment, a.moment)::INTEGER AS minutes_after,
    2 * 6371000 * asin(least(1, sqrt(sin(radians(b.latitude - a.latitude) / 2) ^ 2
        + cos(radians(a.latitude)) * cos(radians(b.latitude)) * sin(radians(b.longitude - a.longitude) / 2) ^ 2
    ))) AS distance_m
FROM events a JOIN events b ON b.moment BETWEEN a.moment - INTERVAL 1 HOUR AND a.moment
