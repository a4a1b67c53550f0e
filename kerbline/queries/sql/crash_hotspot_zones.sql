-- uses: reports
WITH RECURSIVE dense AS (
    SELECT
        [floor(latitude * 500)::INTEGER, floor(longitude * 500)::INTEGER] AS cell,
        count(*) AS crashes, sum(casualties) AS casualties
    FROM (SELECT DISTINCT ON (collision_id) * FROM reports WHERE located)
    GROUP BY cell
    QUALIFY count(*) >= 2 * avg(count(*)) OVER ()
), links AS (
    SELECT a.cell AS a, b.cell AS b
    FROM dense a JOIN dense b ON b.cell[1] BETWEEN a.cell[1] - 1 AND a.cell[1] + 1 AND abs(a.cell[2] - b.cell[2]) <= 1
), reached AS (
    SELECT a, b FROM links
    UNION
    SELECT reached.a, links.b FROM reached JOIN links ON links.a = reached.b
)
SELECT
    corner[1] AS zone_row, corner[2] AS zone_column,
    count(*) AS cells, sum(crashes)::BIGINT AS crashes, sum(casualties)::BIGINT AS casualties
FROM dense JOIN (SELECT a AS cell, min(b) AS corner FROM reached GROUP BY a) USING (cell)
GROUP BY ALL
