-- uses: raw_rows
SELECT ['electricity_generation', 'grid_consumption', 'electricity_prices'][source] AS table_name,
    year(timestamp_utc) AS year, count(*) AS row_count, count(DISTINCT energy_type) AS energy_types,
    min(timestamp_utc) AS min_ts, max(timestamp_utc) AS max_ts
FROM raw_rows
GROUP BY ALL
