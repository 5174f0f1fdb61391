-- uses: balance_hours
SELECT * REPLACE (
    round(price_diff_pct_surplus_vs_deficit + sign(price_diff_pct_surplus_vs_deficit) * 1e-9, 2)
        AS price_diff_pct_surplus_vs_deficit
)
FROM (
    SELECT region_id, date, year, month, quarter, week, day_of_week_name,
        count(*) FILTER (residual < 0) / count(*) AS renewable_share_above_demand,
        stddev_samp(residual) AS stddev_residual_load, avg(price) AS avg_price_eur_mwh,
        min(price) AS min_price_eur_mwh, max(price) AS max_price_eur_mwh,
        stddev_samp(price) AS stddev_price_eur_mwh, avg(supply_ratio) AS avg_supply_ratio,
        count(*) FILTER (surplus) AS surplus_hours_count,
        count(*) FILTER (NOT surplus) AS deficit_hours_count,
        avg(price) FILTER (surplus) AS avg_price_surplus_hours,
        avg(price) FILTER (NOT surplus) AS avg_price_deficit_hours,
        100 * (avg_price_surplus_hours - avg_price_deficit_hours)
            / nullif(avg_price_deficit_hours, 0) AS price_diff_pct_surplus_vs_deficit,
        count(*) FILTER (price < 0) AS negative_price_hours,
        round(100 * negative_price_hours / 24, 2) AS negative_price_pct,
        count(*) FILTER (price < -100) AS extreme_negative_price_hours,
        count(*) FILTER (price > 300) AS extreme_high_price_hours,
        count(*) FILTER (residual < 0) AS renewable_sufficient_hours,
        round(100 * renewable_sufficient_hours / 24, 2) AS renewable_sufficient_pct
    FROM balance_hours GROUP BY ALL
)
