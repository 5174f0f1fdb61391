-- uses: raw_rows
SELECT region_id, ['generation', 'consumption', 'price'][source] AS dataset,
    [energy_type, 'grid_load', 'price_eur_mwh'][source] AS series_name,
    lag(timestamp_utc) OVER (PARTITION BY source, region_id, energy_type ORDER BY timestamp_utc)
        AS last_before_utc,
    timestamp_utc AS first_after_utc,
    date_sub('minute', last_before_utc, first_after_utc) AS gap_minutes
FROM raw_rows
WHERE value IS NOT NULL
QUALIFY first_after_utc - last_before_utc > INTERVAL 15 MINUTE
