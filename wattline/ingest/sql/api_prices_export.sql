-- uses: exported_items
SELECT region_id, reading_utc AS timestamp_utc, ms AS epoch_ms, reading AS price_eur_mwh
FROM exported_items
WHERE dataset = 'price' AND series_name = 'day_ahead'
