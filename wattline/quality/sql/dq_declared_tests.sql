-- uses: mart_energy_mix
WITH nulls AS (
    SELECT 'electricity_generation' AS model,
        count(*) - count(COLUMNS(['timestamp_utc', 'energy_type', 'value_mwh']))
    FROM electricity_generation
    UNION ALL BY NAME
    SELECT 'grid_consumption' AS model, count(*) - count(COLUMNS(['timestamp_utc', 'grid_load']))
    FROM grid_consumption
    UNION ALL BY NAME
    SELECT 'electricity_prices' AS model,
        count(*) - count(COLUMNS(['timestamp_utc', 'price_eur_mwh']))
    FROM electricity_prices
    UNION ALL BY NAME
    SELECT 'stg_generation' AS model,
        count(*) - count(COLUMNS(['timestamp_utc', 'energy_type', 'generation_mwh']))
    FROM stg_generation
    UNION ALL BY NAME
    SELECT 'mart_energy_mix' AS model,
        count(*) - count(COLUMNS(['timestamp_utc', 'energy_type', 'generation_mwh']))
    FROM mart_energy_mix
    UNION ALL BY NAME
    SELECT 'stg_consumption' AS model, count(*) - count(COLUMNS(['timestamp_utc']))
    FROM stg_consumption
    UNION ALL BY NAME
    SELECT 'stg_prices' AS model, count(*) - count(COLUMNS(['timestamp_utc'])) FROM stg_prices
)
SELECT *, failures = 0 AS passed
FROM (
    SELECT model, column_name, 'not_null' AS test_name, failures
    FROM (UNPIVOT nulls ON COLUMNS(* EXCLUDE (model)) INTO NAME column_name VALUE failures)
    UNION ALL
    SELECT 'stg_generation', 'region_id,timestamp_utc,energy_type', 'unique', count(*)
    FROM (
        SELECT 1 FROM stg_generation
        GROUP BY region_id, timestamp_utc, energy_type HAVING count(*) > 1
    )
)
