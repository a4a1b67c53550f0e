-- uses: report_versions
SELECT
    u.update_id, collision_id, u.version_at AS updated_at,
    u.number_of_persons_injured::BIGINT - r.number_of_persons_injured AS added_injured,
    u.number_of_persons_killed::BIGINT - r.number_of_persons_killed AS added_killed
FROM report_versions u JOIN report_versions r USING (collision_id)
WHERE r.update_id IS NULL AND u.update_id IS NOT NULL AND NOT u.is_deleted
    AND u.version_at BETWEEN r.version_at AND r.version_at + INTERVAL 720 HOUR
    AND (added_injured > 0 OR added_killed > 0)
