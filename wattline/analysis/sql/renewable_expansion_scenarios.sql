-- uses: current_consumption
WITH replayed AS (
    SELECT *, factor * (grid_load - residual_load) AS wind_and_solar
    FROM (SELECT *, unnest([1, 1.25, 1.5, 2, 3]::DOUBLE[]) AS factor FROM current_consumption)
    WHERE grid_load > 0 AND residual_load IS NOT NULL
)
SELECT region_id, year(berlin_date) AS year, factor, count(*) AS intervals,
    100 * count(*) FILTER (wind_and_solar > grid_load) / intervals AS green_time_pct,
    100 * sum(least(wind_and_solar, grid_load)) / sum(grid_load) AS covered_load_pct,
    sum(greatest(wind_and_solar - grid_load, 0)) AS surplus_mwh,
    4 * max(greatest(grid_load - wind_and_solar, 0)) AS peak_backup_mw
FROM replayed
GROUP BY ALL
