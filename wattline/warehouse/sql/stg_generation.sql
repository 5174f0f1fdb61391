SELECT region_id, timestamp_utc,
    timezone('Europe/Berlin', timezone('UTC', timestamp_utc)) AS berlin_time,
    berlin_time::DATE AS berlin_date,
    energy_type, category, value_mwh AS generation_mwh, NULL::DOUBLE AS renewable_share_pct,
    date_string, year(timestamp_utc) AS year, month(timestamp_utc) AS month,
    hour(berlin_time) AS hour_berlin, quarter(timestamp_utc) AS quarter, loaded_at
FROM electricity_generation
WHERE value_mwh IS NOT NULL
