SELECT region_id, timestamp_utc,
    timezone('Europe/Berlin', timezone('UTC', timestamp_utc)) AS berlin_time,
    berlin_time::DATE AS berlin_date,
    price_eur_mwh, price_type,
    -- The price categories, in EUR/MWh.
    CASE WHEN price_eur_mwh < 0 THEN 'negative'
         WHEN price_eur_mwh < 20 THEN 'low'
         WHEN price_eur_mwh < 50 THEN 'medium'
         WHEN price_eur_mwh < 100 THEN 'high'
         ELSE 'very_high' END AS price_category,
    date_string, year(timestamp_utc) AS year, month(timestamp_utc) AS month,
    hour(berlin_time) AS hour_berlin, quarter(timestamp_utc) AS quarter, loaded_at
FROM electricity_prices
WHERE price_eur_mwh IS NOT NULL
