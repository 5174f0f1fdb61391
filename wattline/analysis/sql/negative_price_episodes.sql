-- uses: current_prices
WITH marked AS (
    SELECT *,
        lag(price) OVER series < 0
            AND lag(timestamp_utc) OVER series = timestamp_utc - INTERVAL 15 MINUTE AS continues
    FROM current_prices
    WINDOW series AS (PARTITION BY region_id ORDER BY timestamp_utc)
),
numbered AS (
    SELECT *,
        sum(if(continues, 0, 1)) OVER (PARTITION BY region_id ORDER BY timestamp_utc) AS episode
    FROM marked WHERE price < 0
)
SELECT region_id, min(timestamp_utc) AS start_utc,
    max(timestamp_utc) + INTERVAL 15 MINUTE AS end_utc, count(*) AS intervals,
    min(price) AS min_price, avg(price) AS mean_price
FROM numbered
GROUP BY region_id, episode
