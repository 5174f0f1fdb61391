-- The price is the one shown when all of an instant's rows arrive in the same batch.
SELECT region_id, timestamp_utc, if(price_eur_mwh > 0, 'spike', 'extreme_negative') AS kind,
    timezone('Europe/Berlin', timezone('UTC', timestamp_utc)) AS berlin_time,
    arg_max(price_eur_mwh, abs(price_eur_mwh)) AS price_eur_mwh
FROM electricity_prices
WHERE price_eur_mwh NOT BETWEEN -100 AND 300
GROUP BY ALL
