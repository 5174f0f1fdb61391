-- uses: ingested_readings
WITH stored AS (
    SELECT 'electricity_generation' AS table_name, region_id, timestamp_utc,
        energy_type AS series_name, value_mwh AS value
    FROM electricity_generation
    UNION ALL
    SELECT 'grid_consumption', region_id, timestamp_utc, 'grid_load', grid_load
    FROM grid_consumption
    UNION ALL
    SELECT 'electricity_prices', region_id, timestamp_utc, 'day_ahead', price_eur_mwh
    FROM electricity_prices
),
candidates AS (
    SELECT CASE WHEN dataset = 'generation' THEN 'electricity_generation'
                WHEN series_name = 'grid_load' THEN 'grid_consumption'
                WHEN series_name = 'day_ahead' THEN 'electricity_prices' END AS table_name,
        region_id, reading_utc AS timestamp_utc, series_name, reading AS value
    FROM ingested_readings WHERE table_name IS NOT NULL
)
SELECT table_name, region_id, timestamp_utc::DATE AS utc_date, count(*) AS row_count,
    count(*) FILTER (appended) AS appended_rows, sum(value) AS value_sum
FROM (
    SELECT *, false AS appended FROM stored
    UNION ALL
    SELECT *, true FROM candidates
    ANTI JOIN stored USING (table_name, region_id, timestamp_utc, series_name)
)
GROUP BY ALL
