-- uses: raw_rows
SELECT ['generation values', 'grid_load values', 'prices EUR/MWh'][source] AS metric,
    year(timestamp_utc) AS year, min(value) AS min_val, max(value) AS max_val, avg(value) AS avg_val
FROM raw_rows
GROUP BY ALL
