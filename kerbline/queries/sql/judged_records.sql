-- Each data line with the first outcome that applies.
-- uses: export_records
SELECT *, CASE
    WHEN header IS NULL OR 13 > len(list_distinct([name FOR name IN header IF regexp_full_match(name,
        'CRASH (DATE|TIME)|BOROUGH|ZIP CODE|CONTRIBUTING FACTOR VEHICLE 1'
        || '|NUMBER OF (PERSONS|PEDESTRIANS|CYCLIST|MOTORIST) (INJURED|KILLED)')])) THEN 'missing_column'
    WHEN cells IS NULL OR len(cells) <> len(header) THEN 'malformed_line'
    WHEN crash_date IS NULL THEN 'missing_date'
    WHEN NOT regexp_full_match(crash_date, '\d{1,2}/\d{1,2}/\d{4}')
        OR try_strptime(crash_date, '%m/%d/%Y') IS NULL THEN 'invalid_date'
    WHEN 0 > list_min([
        coalesce(try_cast(regexp_extract(cell, '^[\s\pZ\v\x85]*([+-]?\d+)[\s\pZ\v\x85]*$', 1) AS INTEGER), -1)
        FOR cell IN counts IF cell IS NOT NULL
    ]) THEN 'invalid_count'
    ELSE 'accepted' END AS outcome
FROM (SELECT *, list_value(*COLUMNS('number_of_.*')) AS counts FROM export_records)
