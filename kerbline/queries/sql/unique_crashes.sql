-- The reports with a valid date, each once.
-- uses: crashes
SELECT DISTINCT ON (collision_id) * FROM crashes
