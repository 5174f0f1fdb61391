-- The latest non-null price per region and instant.
SELECT DISTINCT ON (region_id, timestamp_utc) region_id, timestamp_utc, price_eur_mwh AS price,
    timezone('Europe/Berlin', timezone('UTC', timestamp_utc))::DATE AS berlin_date
FROM electricity_prices
WHERE price_eur_mwh IS NOT NULL
ORDER BY loaded_at DESC, price_eur_mwh DESC
