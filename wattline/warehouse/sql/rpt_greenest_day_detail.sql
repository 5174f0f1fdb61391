-- uses: generation_cells, study_days
WITH greenest AS (
    FROM study_days
    QUALIFY row_number() OVER (PARTITION BY region_id ORDER BY green_pct DESC, date) = 1
)
SELECT * REPLACE (
    round(generation_mwh + sign(generation_mwh) * 1e-9, 2) AS generation_mwh,
    round(grid_load_mwh + sign(grid_load_mwh) * 1e-9, 2) AS grid_load_mwh,
    round(surplus_mwh + sign(surplus_mwh) * 1e-9, 2) AS surplus_mwh,
    round(day_green_pct + sign(day_green_pct) * 1e-9, 2) AS day_green_pct,
    round(day_total_generation + sign(day_total_generation) * 1e-9, 2) AS day_total_generation,
    round(day_total_surplus + sign(day_total_surplus) * 1e-9, 2) AS day_total_surplus
)
FROM (
    SELECT region_id, date, date::VARCHAR AS date_str, hour_berlin AS hour,
        printf('%02d', hour_berlin) AS hour_str, energy_type, generation_mwh,
        demand AS grid_load_mwh, balance_gap_mwh AS surplus_mwh,
        if(residual < 0, 'Green', 'Non-Green') AS green_flag, green_rows / 4 AS day_green_hours,
        green_pct AS day_green_pct, day_energy AS day_total_generation,
        day_surplus AS day_total_surplus
    FROM generation_cells JOIN greenest USING (region_id, date)
)
