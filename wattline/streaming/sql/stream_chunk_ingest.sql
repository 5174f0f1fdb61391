-- uses: catalog_items
SELECT DISTINCT ON (region_id, series_name, reading_utc)
    region_id, series_name, reading_utc, dataset, reading, fetched_at, fetch_id
FROM catalog_items
WHERE reading IS NOT NULL
ORDER BY fetched_at DESC, fetch_id DESC, place DESC
