-- uses: current_prices
WITH priced AS (
    SELECT *, max(price) OVER of_day - min(price) OVER of_day AS spread,
        timestamp_utc = min(timestamp_utc) OVER of_day AS opens_day
    FROM current_prices
    WINDOW of_day AS (PARTITION BY region_id, berlin_date)
)
SELECT region_id, date_trunc('month', berlin_date)::DATE AS month_start,
    count(DISTINCT berlin_date) AS days, count(*) AS intervals, avg(price) AS mean_price,
    stddev_samp(price) AS stddev_price, avg(spread) FILTER (opens_day) AS mean_daily_spread,
    max(spread) AS max_daily_spread
FROM priced
GROUP BY ALL
