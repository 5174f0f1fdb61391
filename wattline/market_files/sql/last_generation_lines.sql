-- The last downloaded generation line per region and instant.
-- uses: csv_generation_clean
SELECT DISTINCT ON (region_id, start_utc) *
FROM csv_generation_clean
ORDER BY file_id DESC, line_no DESC
