-- uses: balance_hours
SELECT region_id, date, year, month, quarter, week, day_of_week_name,
    count(*) FILTER (price < 0) AS negative_price_hours,
    round(100 * negative_price_hours / 24, 2) AS negative_price_pct,
    count(*) FILTER (price < -100) AS extreme_negative_price_hours,
    round(100 * extreme_negative_price_hours / 24, 2) AS extreme_negative_price_pct,
    min(price) FILTER (price < 0) AS min_negative_price,
    avg(price) FILTER (price < 0) AS avg_negative_price,
    max(price) FILTER (price < 0) AS max_negative_price,
    avg(supply_ratio) FILTER (price < 0) AS avg_supply_ratio_negative_price,
    count(*) FILTER (price < 0 AND surplus) AS negative_price_in_surplus_hours,
    round(100 * negative_price_in_surplus_hours / nullif(negative_price_hours, 0), 2)
        AS negative_price_in_surplus_pct,
    count(*) FILTER (surplus AND price >= -50) AS surplus_high_price_hours,
    count(*) FILTER (surplus AND price >= -150 AND price < -50) AS surplus_low_price_hours,
    count(*) FILTER (surplus AND price < -150) AS surplus_extreme_price_hours,
    count(*) FILTER (price < 0 AND hour_berlin < 12) AS negative_price_morning_hours,
    negative_price_hours - negative_price_morning_hours AS negative_price_evening_hours,
    avg(price) AS avg_daily_price, stddev_samp(price) AS stddev_daily_price,
    avg(residual) FILTER (price < 0) AS avg_residual_load_negative_price,
    min(residual) FILTER (price < 0) AS min_residual_load_negative_price
FROM balance_hours
GROUP BY ALL
