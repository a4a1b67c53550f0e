-- uses: crashes
SELECT
    borough, year,
    (row_number() OVER (PARTITION BY borough, year ORDER BY casualties DESC, crashes DESC, zip_code))::INTEGER AS rank,
    zip_code, crashes, casualties
FROM (
    SELECT borough, year, zip_code, count(*) AS crashes, sum(casualties)::BIGINT AS casualties
    FROM crashes WHERE borough <> 'UNKNOWN' AND zip_code IS NOT NULL GROUP BY ALL
)
QUALIFY rank <= 3
