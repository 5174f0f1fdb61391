-- uses: raw_rows
SELECT ['generation', 'consumption', 'prices'][source] AS table_name, year(timestamp_utc) AS year,
    count(*) - count(timestamp_utc) AS null_timestamp, count(*) - count(value) AS null_value,
    count(*) FILTER (source = 1) - count(energy_type) AS null_energy_type
FROM raw_rows
GROUP BY ALL
