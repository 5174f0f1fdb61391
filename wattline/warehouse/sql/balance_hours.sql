-- The hourly balance with its calendar, and short names for the measures that reports use most.
-- uses: fct_energy_balance, report_calendar
SELECT *, total_generation_mwh AS energy, total_grid_load_mwh AS demand,
    avg_residual_load_mwh AS residual, avg_price_eur_mwh AS price, is_surplus = 1 AS surplus,
    year BETWEEN 2019 AND 2025 AS in_study
FROM fct_energy_balance JOIN report_calendar USING (date, year, month, quarter)
