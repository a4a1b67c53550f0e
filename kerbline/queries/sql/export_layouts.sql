-- uses: export_lines
WITH layouts AS (
    SELECT
        coalesce(list_sort(list_distinct(cells)), []) AS "columns",
        count(*) AS downloads, min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
    FROM collision_exports e LEFT JOIN export_lines h ON h.fetch_id = e.fetch_id AND h.line_no = 1
    WHERE completed AND content IS NOT NULL
    GROUP BY ALL
)
SELECT *, [
    name FOR name IN [
        'BOROUGH', 'CONTRIBUTING FACTOR VEHICLE 1', 'CRASH DATE', 'CRASH TIME',
        'NUMBER OF CYCLIST INJURED', 'NUMBER OF CYCLIST KILLED',
        'NUMBER OF MOTORIST INJURED', 'NUMBER OF MOTORIST KILLED',
        'NUMBER OF PEDESTRIANS INJURED', 'NUMBER OF PEDESTRIANS KILLED',
        'NUMBER OF PERSONS INJURED', 'NUMBER OF PERSONS KILLED', 'ZIP CODE'
    ] IF NOT list_contains("columns", name)
] AS missing_columns
FROM layouts
