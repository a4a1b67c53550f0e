-- uses: report_versions
SELECT
    * EXCLUDE (is_deleted, version_no, valid_to),
    isodow(date) >= 6 AS is_weekend, year(date)::INTEGER AS year, month(date)::INTEGER AS month
FROM report_versions
WHERE valid_to IS NULL AND NOT is_deleted
