-- Figures per region and day of the study period.
-- uses: balance_hours
SELECT region_id, date, count(*) FILTER (residual < 0) AS green_rows,
    100 * green_rows / count(*) AS green_pct,
    avg(100 * balance_gap_mwh / nullif(demand, 0)) AS net_pct, avg(demand) AS day_demand,
    sum(energy) AS day_energy, sum(balance_gap_mwh) AS day_surplus, avg(price) AS day_price
FROM balance_hours
WHERE in_study
GROUP BY ALL
