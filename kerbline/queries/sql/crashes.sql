-- The rows with a valid date.
-- uses: reports
SELECT * FROM reports WHERE date IS NOT NULL
