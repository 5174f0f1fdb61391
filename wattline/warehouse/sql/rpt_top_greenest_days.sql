-- uses: study_days
SELECT * REPLACE (
    round(green_sufficient_pct + sign(green_sufficient_pct) * 1e-9, 2) AS green_sufficient_pct,
    round(avg_renewable_share_pct + sign(avg_renewable_share_pct) * 1e-9, 2)
        AS avg_renewable_share_pct,
    round(avg_grid_load_mwh + sign(avg_grid_load_mwh) * 1e-9, 2) AS avg_grid_load_mwh,
    round(total_generation_mwh + sign(total_generation_mwh) * 1e-9, 2) AS total_generation_mwh,
    round(total_surplus_mwh + sign(total_surplus_mwh) * 1e-9, 2) AS total_surplus_mwh,
    round(avg_price_eur_mwh + sign(avg_price_eur_mwh) * 1e-9, 2) AS avg_price_eur_mwh
)
FROM (
    SELECT region_id,
        row_number() OVER (PARTITION BY region_id ORDER BY green_rows DESC, date) AS green_rank,
        date, year(date) AS year, month(date) AS month, date::VARCHAR AS date_str,
        dayname(date) AS day_name, green_rows / 4 AS green_sufficient_hours,
        green_pct AS green_sufficient_pct, net_pct AS avg_renewable_share_pct,
        day_demand AS avg_grid_load_mwh, day_energy AS total_generation_mwh,
        day_surplus AS total_surplus_mwh, day_price AS avg_price_eur_mwh
    FROM study_days
    QUALIFY green_rank <= 10
)
