-- uses: last_generation_lines, csv_consumption_clean, last_price_lines
SELECT region_id, start_utc, wind_onshore, wind_offshore, photovoltaics, lignite, hard_coal,
    fossil_gas, grid_load, residual_load, price_eur_mwh,
    grid_load - (wind_onshore + wind_offshore + photovoltaics) AS computed_residual_load,
    residual_load - computed_residual_load AS residual_error,
    (wind_onshore + wind_offshore + photovoltaics) / nullif(grid_load, 0) AS re_share,
    coalesce(re_share > 1, false) AS is_surplus
FROM last_generation_lines
JOIN (
    SELECT DISTINCT ON (region_id, start_utc) *
    FROM csv_consumption_clean ORDER BY file_id DESC, line_no DESC
) USING (region_id, start_utc)
LEFT JOIN last_price_lines USING (region_id, start_utc)
