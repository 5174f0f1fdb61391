-- uses: balance_hours
SELECT region_id, date, year, month, quarter, week, day_of_week_num, day_of_week_name,
    sum(energy) AS total_generation_mwh, avg(energy) AS avg_hourly_generation_mwh,
    max(energy) AS max_hourly_generation_mwh, min(energy) AS min_hourly_generation_mwh,
    stddev_samp(energy) AS stddev_generation_mwh,
    sum(demand) AS total_grid_load_mwh, avg(demand) AS avg_hourly_load_mwh,
    max(demand) AS max_hourly_load_mwh, min(demand) AS min_hourly_load_mwh,
    sum(balance_gap_mwh) AS total_balance_gap_mwh,
    count(*) FILTER (surplus) AS surplus_hours, 24 - surplus_hours AS deficit_hours,
    round(100 * surplus_hours / 24, 2) AS surplus_pct, avg(supply_ratio) AS avg_supply_ratio,
    avg(price) AS avg_price_eur_mwh, min(price) AS min_price_eur_mwh,
    max(price) AS max_price_eur_mwh, count(*) FILTER (price < 0) AS negative_price_hours,
    count(*) FILTER (residual < 0) AS renewable_sufficient_hours,
    round(100 * renewable_sufficient_hours / 24, 2) AS renewable_sufficient_pct
FROM balance_hours
GROUP BY ALL
