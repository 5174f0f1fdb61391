-- The rows of all three raw tables with their main measure; ``source`` numbers the tables.
SELECT 1 AS source, region_id, timestamp_utc, energy_type, value_mwh AS value, loaded_at
FROM electricity_generation
UNION ALL
SELECT 2, region_id, timestamp_utc, NULL, grid_load, loaded_at FROM grid_consumption
UNION ALL
SELECT 3, region_id, timestamp_utc, NULL, price_eur_mwh, loaded_at FROM electricity_prices
