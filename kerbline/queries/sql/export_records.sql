-- Each data line with its cells found through the header.
-- uses: export_lines
WITH lines AS (
    SELECT l.*, h.cells AS header
    FROM export_lines l LEFT JOIN export_lines h ON h.fetch_id = l.fetch_id AND h.line_no = 1
    WHERE l.line_no > 1
)
SELECT
    *,
    nullif(cells[list_position(header, 'COLLISION ID')], '') AS collision_id,
    nullif(cells[list_position(header, 'CRASH DATE')], '') AS crash_date,
    nullif(cells[list_position(header, 'CRASH TIME')], '') AS crash_time,
    nullif(cells[list_position(header, 'BOROUGH')], '') AS borough,
    nullif(cells[list_position(header, 'ZIP CODE')], '') AS zip_code,
    nullif(cells[list_position(header, 'NUMBER OF PERSONS INJURED')], '') AS number_of_persons_injured,
    nullif(cells[list_position(header, 'NUMBER OF PERSONS KILLED')], '') AS number_of_persons_killed,
    nullif(cells[list_position(header, 'NUMBER OF PEDESTRIANS INJURED')], '') AS number_of_pedestrians_injured,
    nullif(cells[list_position(header, 'NUMBER OF PEDESTRIANS KILLED')], '') AS number_of_pedestrians_killed,
    nullif(cells[list_position(header, 'NUMBER OF CYCLIST INJURED')], '') AS number_of_cyclist_injured,
    nullif(cells[list_position(header, 'NUMBER OF CYCLIST KILLED')], '') AS number_of_cyclist_killed,
    nullif(cells[list_position(header, 'NUMBER OF MOTORIST INJURED')], '') AS number_of_motorist_injured,
    nullif(cells[list_position(header, 'NUMBER OF MOTORIST KILLED')], '') AS number_of_motorist_killed,
    nullif(cells[list_position(header, 'CONTRIBUTING FACTOR VEHICLE 1')], '') AS contributing_factor_vehicle_1
FROM lines
