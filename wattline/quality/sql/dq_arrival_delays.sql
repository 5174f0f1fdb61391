-- uses: raw_rows
SELECT ['electricity_generation', 'grid_consumption', 'electricity_prices'][source] AS table_name,
    date_trunc('month', timestamp_utc)::DATE AS month_start, count(*) AS row_count,
    count(*) FILTER (loaded_at > timestamp_utc + INTERVAL 2 DAY) AS over_2_days,
    count(*) FILTER (loaded_at > timestamp_utc + INTERVAL 7 DAY) AS over_7_days,
    count(*) FILTER (loaded_at > timestamp_utc + INTERVAL 31 DAY) AS over_31_days,
    avg(date_sub('minute', timestamp_utc, loaded_at)) / 60 AS mean_delay_hours,
    max(date_sub('minute', timestamp_utc, loaded_at)) / 60 AS max_delay_hours
FROM raw_rows
GROUP BY ALL
