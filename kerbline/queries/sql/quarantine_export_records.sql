-- uses: judged_records
SELECT fetch_id, outcome, count(*) AS records, min(line_no)::INTEGER AS first_line FROM judged_records GROUP BY ALL
