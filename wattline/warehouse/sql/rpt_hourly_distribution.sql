-- uses: balance_hours
WITH exact AS (
    SELECT region_id, hour_berlin AS hour, printf('%02d', hour_berlin) AS hour_str,
        count(*) AS total_intervals, count(*) FILTER (residual < 0) AS green_sufficient_intervals,
        total_intervals - green_sufficient_intervals AS non_green_intervals,
        100 * green_sufficient_intervals / total_intervals AS green_sufficient_pct,
        avg(residual) AS avg_residual_load_mwh, avg(demand) AS avg_grid_load_mwh,
        avg(energy) AS avg_generation_mwh, avg(price) FILTER (residual < 0) AS avg_price_green,
        avg(price) FILTER (residual >= 0) AS avg_price_non_green,
        round(avg_price_non_green + sign(avg_price_non_green) * 1e-9, 2)
            - round(avg_price_green + sign(avg_price_green) * 1e-9, 2)
            AS price_diff_non_green_vs_green,
        count(DISTINCT date) FILTER (residual < 0) AS green_days,
        count(DISTINCT date) AS total_days, 100 * green_days / total_days AS green_days_pct
    FROM balance_hours WHERE in_study GROUP BY ALL
)
SELECT * REPLACE (
    round(green_sufficient_pct + sign(green_sufficient_pct) * 1e-9, 2) AS green_sufficient_pct,
    round(avg_residual_load_mwh + sign(avg_residual_load_mwh) * 1e-9, 2) AS avg_residual_load_mwh,
    round(avg_grid_load_mwh + sign(avg_grid_load_mwh) * 1e-9, 2) AS avg_grid_load_mwh,
    round(avg_generation_mwh + sign(avg_generation_mwh) * 1e-9, 2) AS avg_generation_mwh,
    round(avg_price_green + sign(avg_price_green) * 1e-9, 2) AS avg_price_green,
    round(avg_price_non_green + sign(avg_price_non_green) * 1e-9, 2) AS avg_price_non_green,
    round(price_diff_non_green_vs_green + sign(price_diff_non_green_vs_green) * 1e-9, 2)
        AS price_diff_non_green_vs_green,
    round(green_days_pct + sign(green_days_pct) * 1e-9, 2) AS green_days_pct
)
FROM exact
