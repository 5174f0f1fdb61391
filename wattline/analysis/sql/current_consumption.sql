-- The latest consumption row with a load, per region and instant.
-- uses: stg_consumption
SELECT DISTINCT ON (region_id, timestamp_utc)
    region_id, timestamp_utc, berlin_date, hour_berlin, grid_load, residual_load
FROM stg_consumption
ORDER BY loaded_at DESC, grid_load DESC, residual_load DESC NULLS LAST
