-- uses: balance_hours
SELECT * REPLACE (
    round(surplus_rate_pct + sign(surplus_rate_pct) * 1e-9, 2) AS surplus_rate_pct,
    round(price_diff_pct + sign(price_diff_pct) * 1e-9, 2) AS price_diff_pct,
    round(negative_price_rate_in_surplus_pct + sign(negative_price_rate_in_surplus_pct) * 1e-9, 2)
        AS negative_price_rate_in_surplus_pct
)
FROM (
    SELECT region_id, month AS month_num, monthname(date) AS month_name, hour_berlin,
        ['Night (00-06)', 'Morning (06-12)', 'Afternoon (12-18)', 'Evening (18-24)']
            [hour_berlin // 6 + 1] AS time_period,
        count(*) AS total_15min_intervals, count(*) FILTER (surplus) AS surplus_15min_intervals,
        100 * surplus_15min_intervals / count(*) AS surplus_rate_pct,
        avg(supply_ratio) FILTER (surplus) AS avg_supply_ratio_surplus,
        avg(supply_ratio) FILTER (NOT surplus) AS avg_supply_ratio_deficit,
        avg(price) FILTER (surplus) AS avg_price_surplus,
        avg(price) FILTER (NOT surplus) AS avg_price_deficit,
        coalesce(
            100 * (avg_price_surplus - avg_price_deficit) / nullif(abs(avg_price_deficit), 0), 0
        ) AS price_diff_pct,
        count(*) FILTER (surplus AND price < 0) AS negative_price_in_surplus,
        100 * negative_price_in_surplus / nullif(surplus_15min_intervals, 0)
            AS negative_price_rate_in_surplus_pct,
        avg(residual) FILTER (surplus) AS avg_residual_load_surplus,
        min(residual) FILTER (surplus) AS min_residual_load_surplus
    FROM balance_hours GROUP BY ALL
)
