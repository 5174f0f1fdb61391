-- uses: mart_energy_mix
WITH years AS (
    SELECT region_id, year(berlin_date) AS year, sum(generation_mwh) AS total_mwh,
        sum(if(category = 'renewable', generation_mwh, 0)) AS renewable_mwh,
        100 * renewable_mwh / nullif(total_mwh, 0) AS exact,
        round(exact + sign(exact) * 1e-9, 2) AS pct
    FROM mart_energy_mix GROUP BY ALL
)
SELECT region_id, year, total_mwh, renewable_mwh, pct AS renewable_share_pct,
    if(pct IS NULL, NULL, rank() OVER (of_year ORDER BY pct DESC NULLS LAST)) AS share_rank,
    pct - arg_min(pct, year) OVER (PARTITION BY region_id) AS growth_points,
    100 * sum(renewable_mwh) OVER of_year / nullif(sum(total_mwh) OVER of_year, 0)
        AS all_regions_share_pct
FROM years
WINDOW of_year AS (PARTITION BY year)
