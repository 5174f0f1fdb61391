-- uses: current_consumption
SELECT *,
    100 * mean_load_mw / avg(mean_load_mw) OVER (PARTITION BY region_id, year) AS relative_load_pct
FROM (
    SELECT region_id, year(berlin_date) AS year, hour_berlin AS hour, count(*) AS intervals,
        4 * avg(grid_load) AS mean_load_mw
    FROM current_consumption WHERE grid_load > 0 GROUP BY ALL
)
