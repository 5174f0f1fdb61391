-- uses: rpt_daily_summary
SELECT * REPLACE (
    round(balance_gap_mwh + sign(balance_gap_mwh) * 1e-9, 2) AS balance_gap_mwh,
    round(avg_supply_ratio + sign(avg_supply_ratio) * 1e-9, 2) AS avg_supply_ratio,
    round(renewable_share_pct + sign(renewable_share_pct) * 1e-9, 2) AS renewable_share_pct
)
FROM (
    SELECT region_id, date, year, month, quarter, week, day_of_week_num, day_of_week_name,
        total_generation_mwh, total_grid_load_mwh,
        total_generation_mwh - total_grid_load_mwh AS balance_gap_mwh,
        surplus_hours, deficit_hours, surplus_pct, avg_supply_ratio,
        renewable_sufficient_hours, renewable_sufficient_pct,
        (renewable_sufficient_hours >= 12)::INT AS is_green_sufficient,
        100 * balance_gap_mwh / nullif(total_grid_load_mwh, 0) AS renewable_share_pct,
        avg_price_eur_mwh, min_price_eur_mwh, max_price_eur_mwh, negative_price_hours
    FROM rpt_daily_summary
)
