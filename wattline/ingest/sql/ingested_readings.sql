-- The lake's readings of all three datasets.
-- uses: catalog_items, chunk_fetch_plan
SELECT region_id, series_name, reading_utc, reading, year(reading_utc) AS year, dataset, category
FROM catalog_items JOIN chunk_fetch_plan USING (region_id, filter_id, chunk_ms)
WHERE reading IS NOT NULL AND reading_utc BETWEEN '2019-01-01' AND '2026-01-01'
QUALIFY row_number() OVER (
    PARTITION BY region_id, series_name, reading_utc
    ORDER BY fetched_at DESC, fetch_id DESC, place DESC) = 1
