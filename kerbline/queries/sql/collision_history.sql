-- uses: report_versions
SELECT
    collision_id, version_no, update_id, version_at AS valid_from, valid_to, is_deleted,
    if(is_deleted, NULL, date) AS date,
    if(is_deleted, NULL, borough) AS borough,
    if(is_deleted, NULL, number_of_persons_injured) AS injured,
    if(is_deleted, NULL, number_of_persons_killed) AS killed
FROM report_versions
