-- The mix mart as a 'first' run at the start of 2025 sees it, and as the 'latest' run does.
-- uses: stg_generation, stg_consumption, stg_prices
WITH runs (run, ran_at) AS (VALUES ('first', TIMESTAMP '2025-01-01'), ('latest', 'infinity')),
g AS (
    FROM stg_generation JOIN runs ON loaded_at < ran_at
    QUALIFY row_number() OVER (
        PARTITION BY run, region_id, timestamp_utc, energy_type
        ORDER BY loaded_at DESC, generation_mwh DESC, category DESC NULLS LAST) = 1
),
c AS (
    FROM stg_consumption JOIN runs ON loaded_at < ran_at
    QUALIFY row_number() OVER (
        PARTITION BY run, region_id, timestamp_utc
        ORDER BY loaded_at DESC, grid_load DESC, residual_load DESC NULLS LAST,
            pumped_storage_consumption DESC NULLS LAST) = 1
),
p AS (
    FROM stg_prices JOIN runs ON loaded_at < ran_at
    QUALIFY row_number() OVER (
        PARTITION BY run, region_id, timestamp_utc
        ORDER BY loaded_at DESC, price_eur_mwh DESC, price_type DESC NULLS LAST) = 1
)
SELECT run, region_id, timestamp_utc, energy_type, g.berlin_date, g.berlin_time, g.hour_berlin,
    category, generation_mwh, grid_load, residual_load, pumped_storage_consumption,
    price_eur_mwh, price_type, price_category,
    generation_mwh / nullif(grid_load, 0) AS generation_share_pct,
    price_eur_mwh * generation_mwh AS generation_revenue_eur, g.year, g.month, g.quarter
FROM g
LEFT JOIN c USING (run, region_id, timestamp_utc)
LEFT JOIN p USING (run, region_id, timestamp_utc)
