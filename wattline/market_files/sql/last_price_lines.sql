-- The last downloaded home price per region and instant.
-- uses: csv_prices_clean
SELECT DISTINCT ON (region_id, start_utc) *
FROM csv_prices_clean
WHERE zone = 'home_zone'
ORDER BY file_id DESC, line_no DESC
