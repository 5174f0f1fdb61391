-- The last fetched item per series and instant among the chunks marked for export.
-- uses: catalog_items, chunk_fetch_plan
FROM catalog_items JOIN chunk_fetch_plan USING (region_id, filter_id, chunk_ms)
WHERE for_export
QUALIFY row_number() OVER (
    PARTITION BY region_id, series_name, reading_utc
    ORDER BY fetched_at DESC, fetch_id DESC, place DESC) = 1
