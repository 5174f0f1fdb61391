SELECT region_id, timestamp_utc,
    timezone('Europe/Berlin', timezone('UTC', timestamp_utc)) AS berlin_time,
    berlin_time::DATE AS berlin_date,
    grid_load, residual_load, pumped_storage_consumption,
    date_string, year(timestamp_utc) AS year, month(timestamp_utc) AS month,
    hour(berlin_time) AS hour_berlin, quarter(timestamp_utc) AS quarter, loaded_at
FROM grid_consumption
WHERE grid_load IS NOT NULL
