-- uses: unique_crashes, stream_amended_totals
WITH published AS (
    SELECT
        make_date(year, month, 1) AS month_start, borough,
        count(*) AS crashes, sum(injured)::BIGINT AS injured, sum(killed)::BIGINT AS killed
    FROM unique_crashes GROUP BY ALL
)
SELECT
    month_start, borough,
    coalesce(b.crashes, 0) AS crashes_before, coalesce(a.crashes, 0) AS crashes_after,
    coalesce(b.injured, 0) AS injured_before, coalesce(a.injured, 0) AS injured_after,
    coalesce(b.killed, 0) AS killed_before, coalesce(a.killed, 0) AS killed_after
FROM published b FULL JOIN stream_amended_totals a USING (month_start, borough)
WHERE crashes_before <> crashes_after OR injured_before <> injured_after OR killed_before <> killed_after
