-- Figures per region and UTC day of the market frame.
-- uses: market_frame
SELECT * REPLACE (
    round(green_sufficient_pct + sign(green_sufficient_pct) * 1e-9, 2) AS green_sufficient_pct,
    round(avg_renewable_share + sign(avg_renewable_share) * 1e-9, 2) AS avg_renewable_share,
    round(avg_residual_load + sign(avg_residual_load) * 1e-9, 2) AS avg_residual_load,
    round(wind_onshore_mwh + sign(wind_onshore_mwh) * 1e-9, 2) AS wind_onshore_mwh,
    round(wind_offshore_mwh + sign(wind_offshore_mwh) * 1e-9, 2) AS wind_offshore_mwh,
    round(photovoltaics_mwh + sign(photovoltaics_mwh) * 1e-9, 2) AS photovoltaics_mwh,
    round(grid_load_mwh + sign(grid_load_mwh) * 1e-9, 2) AS grid_load_mwh
)
FROM (
    SELECT region_id, start_utc::DATE AS utc_date,
        count(*) FILTER (residual_load < 0) / 4 AS green_sufficient_hours,
        count(*) AS total_quarters,
        400 * green_sufficient_hours / total_quarters AS green_sufficient_pct,
        avg(100 * re_share) AS avg_renewable_share, avg(residual_load) AS avg_residual_load,
        coalesce(sum(wind_onshore), 0) AS wind_onshore_mwh,
        coalesce(sum(wind_offshore), 0) AS wind_offshore_mwh,
        coalesce(sum(photovoltaics), 0) AS photovoltaics_mwh,
        coalesce(sum(grid_load), 0) AS grid_load_mwh
    FROM market_frame GROUP BY ALL
)
