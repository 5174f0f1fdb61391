-- uses: ingested_readings
WITH readings AS (
    SELECT *, timezone('Europe/Berlin', timezone('UTC', reading_utc)) AS wall,
        dataset = 'generation' AS generates, if(series_name = 'day_ahead', reading, NULL) AS price,
        bool_or(series_name = 'grid_load') OVER (PARTITION BY region_id, reading_utc) AS has_load
    FROM ingested_readings
)
SELECT region_id, wall::DATE AS date, hour(wall) AS hour_berlin,
    sum(reading) FILTER (generates) AS total_generation_mwh,
    count(DISTINCT series_name) FILTER (generates) AS energy_types_count,
    count(DISTINCT category) FILTER (generates) AS energy_categories_count,
    avg(reading) FILTER (series_name = 'grid_load') AS total_grid_load_mwh,
    avg(reading) FILTER (series_name = 'residual_load' AND has_load) AS avg_residual_load_mwh,
    avg(price) AS avg_price_eur_mwh, min(price) AS min_price_eur_mwh,
    max(price) AS max_price_eur_mwh, sum((price < 0)::INT)::BIGINT AS negative_price_blocks,
    total_generation_mwh / nullif(total_grid_load_mwh, 0) AS supply_ratio,
    total_generation_mwh - total_grid_load_mwh AS balance_gap_mwh,
    coalesce(balance_gap_mwh > 0, false)::INT AS is_surplus,
    year(wall) AS year, month(wall) AS month, quarter(wall) AS quarter
FROM readings
GROUP BY ALL
HAVING total_generation_mwh IS NOT NULL
