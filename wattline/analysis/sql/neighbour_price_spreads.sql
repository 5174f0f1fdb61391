-- uses: csv_prices_clean
WITH kept AS (
    SELECT DISTINCT ON (region_id, zone, start_utc) region_id, zone, start_utc, price_eur_mwh AS price
    FROM csv_prices_clean ORDER BY file_id DESC, line_no DESC
),
paired AS (
    SELECT region_id, other.zone, home.price - other.price AS spread,
        home.price < 0 AND other.price < 0 AS both_negative,
        date_trunc('month', timezone('Europe/Berlin', timezone('UTC', start_utc))) AS month
    FROM kept AS home JOIN kept AS other USING (region_id, start_utc)
    WHERE home.zone = 'home_zone' AND other.zone <> 'home_zone' AND spread IS NOT NULL
)
SELECT region_id, zone, month::DATE AS month_start, count(*) AS pairs,
    count(*) FILTER (abs(spread) < 0.005) AS equal_intervals,
    count(*) FILTER (abs(spread) >= 0.005 AND spread < 0) AS home_cheaper_intervals,
    count(*) FILTER (abs(spread) >= 0.005 AND spread > 0) AS home_dearer_intervals,
    count(*) FILTER (both_negative) AS both_negative_intervals,
    avg(spread) AS mean_spread, avg(abs(spread)) AS mean_abs_spread,
    max(abs(spread)) AS max_abs_spread
FROM paired GROUP BY ALL
