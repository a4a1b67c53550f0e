-- uses: parsed_reports
SELECT collision_id, crash_date, date FROM parsed_reports
