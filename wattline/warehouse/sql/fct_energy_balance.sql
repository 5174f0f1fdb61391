-- uses: stg_generation, stg_consumption, stg_prices
SELECT *,
    total_generation_mwh / nullif(total_grid_load_mwh, 0) AS supply_ratio,
    total_generation_mwh - total_grid_load_mwh AS balance_gap_mwh,
    coalesce(balance_gap_mwh > 0, false)::INT AS is_surplus,
    year(date) AS year, month(date) AS month, quarter(date) AS quarter
FROM (
    SELECT region_id, berlin_date AS date, hour_berlin,
        sum(generation_mwh) AS total_generation_mwh,
        count(DISTINCT energy_type) AS energy_types_count,
        count(DISTINCT category) AS energy_categories_count
    FROM stg_generation GROUP BY ALL
)
LEFT JOIN (
    SELECT region_id, berlin_date AS date, hour_berlin,
        avg(grid_load) AS total_grid_load_mwh, avg(residual_load) AS avg_residual_load_mwh
    FROM stg_consumption GROUP BY ALL
) USING (region_id, date, hour_berlin)
LEFT JOIN (
    SELECT region_id, berlin_date AS date, hour_berlin,
        avg(price_eur_mwh) AS avg_price_eur_mwh, min(price_eur_mwh) AS min_price_eur_mwh,
        max(price_eur_mwh) AS max_price_eur_mwh,
        count(*) FILTER (price_eur_mwh < 0) AS negative_price_blocks
    FROM stg_prices GROUP BY ALL
) USING (region_id, date, hour_berlin)
