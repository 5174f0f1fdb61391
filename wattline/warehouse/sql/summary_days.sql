-- The daily summary with its net balance and whether the day was green.
-- uses: rpt_daily_summary
SELECT region_id, date, year, month, avg_price_eur_mwh AS price,
    renewable_sufficient_hours >= 12 AS green,
    total_generation_mwh - total_grid_load_mwh AS net,
    net / nullif(total_grid_load_mwh, 0) AS ratio
FROM rpt_daily_summary
