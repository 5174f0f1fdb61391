SELECT region_id, date_trunc('hour', timestamp_utc) AS hour_utc,
    sum(value_mwh) AS total_generation_mwh, count(DISTINCT energy_type) AS energy_types_count,
    avg(grid_load) AS avg_grid_load_mwh, avg(residual_load) AS avg_residual_load_mwh,
    avg(price_eur_mwh) AS avg_price_eur_mwh, min(price_eur_mwh) AS min_price_eur_mwh,
    max(price_eur_mwh) AS max_price_eur_mwh,
    count(*) FILTER (price_eur_mwh < 0) AS negative_price_blocks
FROM (
    FROM electricity_generation WHERE value_mwh IS NOT NULL
    UNION ALL BY NAME FROM grid_consumption WHERE grid_load IS NOT NULL
    UNION ALL BY NAME FROM electricity_prices WHERE price_eur_mwh IS NOT NULL
)
GROUP BY ALL
