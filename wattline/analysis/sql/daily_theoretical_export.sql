-- uses: market_frame
SELECT region_id, start_utc::DATE AS utc_date, count(*) FILTER (excess > 0) AS export_intervals,
    sum(greatest(excess, 0)) AS excess_mwh, excess_mwh / 4 AS total_export_mwh
FROM (
    SELECT *,
        list_sum([0, photovoltaics, wind_onshore, wind_offshore, lignite, fossil_gas, hard_coal])
            - grid_load AS excess
    FROM market_frame
)
GROUP BY ALL
