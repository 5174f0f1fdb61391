-- uses: market_frame
SELECT region_id, is_surplus, count(*) AS intervals, count(price_eur_mwh) AS price_count,
    avg(price_eur_mwh) AS mean_price, min(price_eur_mwh) AS min_price,
    quantile_cont(price_eur_mwh, 0.25) AS q1_price, median(price_eur_mwh) AS median_price,
    quantile_cont(price_eur_mwh, 0.75) AS q3_price, max(price_eur_mwh) AS max_price,
    count(*) FILTER (price_eur_mwh < 0) / intervals AS negative_price_rate
FROM market_frame
GROUP BY ALL
