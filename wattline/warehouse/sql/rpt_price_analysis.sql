-- uses: balance_hours
SELECT region_id, date, hour_berlin, year, month, quarter, week, day_of_week_num,
    day_of_week_name, avg_price_eur_mwh, min_price_eur_mwh, max_price_eur_mwh,
    row_number() OVER (of_day ORDER BY price DESC NULLS LAST, hour_berlin) AS daily_price_rank_high,
    row_number() OVER (of_day ORDER BY price NULLS FIRST, hour_berlin) AS daily_price_rank_low,
    avg(price) OVER (PARTITION BY region_id, year, month) AS monthly_avg_price,
    price - monthly_avg_price AS price_vs_monthly_avg,
    -- The dashboards' price tiers, in EUR/MWh.
    CASE WHEN price < 0 THEN 'negative'
         WHEN price < 30 THEN 'very_low'
         WHEN price < 50 THEN 'low'
         WHEN price < 80 THEN 'medium'
         WHEN price < 120 THEN 'high'
         ELSE 'very_high' END AS price_tier,
    negative_price_blocks
FROM balance_hours
WINDOW of_day AS (PARTITION BY region_id, date)
