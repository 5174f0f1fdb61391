-- uses: balance_hours
SELECT * REPLACE (
    round(renewable_share_pct + sign(renewable_share_pct) * 1e-9, 2) AS renewable_share_pct
)
FROM (
    SELECT region_id, date, hour_berlin AS hour, date::VARCHAR AS date_str, year, month,
        price AS price_eur_mwh, demand AS grid_load_mwh, energy AS generation_mwh,
        balance_gap_mwh AS surplus_mwh, is_surplus,
        if(surplus, 'Surplus', 'Non-Surplus') AS surplus_flag, residual AS residual_load_mwh,
        if(residual < 0, 'Green', 'Non-Green') AS green_flag,
        100 * energy / nullif(demand, 0) AS renewable_share_pct
    FROM balance_hours
    WHERE in_study AND price IS NOT NULL
)
