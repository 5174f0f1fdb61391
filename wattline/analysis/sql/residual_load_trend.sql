-- uses: current_consumption
WITH months AS (
    SELECT region_id, date_trunc('month', berlin_date)::DATE AS month_start, count(*) AS intervals,
        sum(grid_load) AS load_mwh, sum(greatest(residual_load, 0)) AS backup_mwh,
        sum(greatest(-residual_load, 0)) AS surplus_mwh, 4 * max(residual_load) AS peak_residual_mw,
        100 * backup_mwh / load_mwh AS backup_share_pct
    FROM current_consumption WHERE grid_load > 0 AND residual_load IS NOT NULL GROUP BY ALL
)
SELECT months.*, months.backup_share_pct - earlier.backup_share_pct AS share_change_points
FROM months
LEFT JOIN months AS earlier
    ON months.region_id = earlier.region_id
        AND months.month_start = earlier.month_start + INTERVAL 12 MONTH
