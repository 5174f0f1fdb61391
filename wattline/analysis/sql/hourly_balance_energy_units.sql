-- uses: mart_energy_mix, current_consumption
WITH supply AS (
    SELECT region_id, date_trunc('hour', timestamp_utc) AS hour_utc,
        sum(generation_mwh) AS generation_mwh,
        sum(if(category = 'renewable', generation_mwh, 0)) AS renewable_mwh
    FROM mart_energy_mix GROUP BY ALL
),
demand AS (
    SELECT region_id, date_trunc('hour', timestamp_utc) AS hour_utc, sum(grid_load) AS load_mwh,
        sum(residual_load) AS residual_load_mwh, count(*) AS load_intervals
    FROM current_consumption GROUP BY ALL
)
SELECT * REPLACE (coalesce(load_intervals, 0) AS load_intervals),
    generation_mwh - load_mwh AS balance_gap_mwh,
    generation_mwh / nullif(load_mwh, 0) AS supply_ratio,
    coalesce(generation_mwh > load_mwh, false)::INT AS is_surplus
FROM supply LEFT JOIN demand USING (region_id, hour_utc)
