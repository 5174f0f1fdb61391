-- uses: current_prices
WITH windows AS (
    SELECT region_id, starts.berlin_date, start_utc, start_utc + INTERVAL 4 HOUR AS end_utc,
        avg(price) AS window_price
    FROM (
        SELECT region_id, berlin_date, timestamp_utc AS start_utc,
            timestamp_utc + to_minutes(15 * unnest(range(16))) AS timestamp_utc
        FROM current_prices
    ) AS starts
    JOIN current_prices USING (region_id, timestamp_utc)
    GROUP BY ALL HAVING count(*) = 16
)
SELECT DISTINCT ON (region_id, berlin_date) *
FROM windows
JOIN (SELECT region_id, berlin_date, avg(price) AS day_price FROM current_prices GROUP BY ALL)
    USING (region_id, berlin_date)
ORDER BY round(window_price, 6), start_utc
