SELECT region_id, energy_type, year(timestamp_utc) AS year, sum(records)::BIGINT AS total_records,
    count(*) AS unique_timestamps,
    1 + date_sub('minute', min(timestamp_utc), max(timestamp_utc)) // 15 AS expected_timestamps,
    greatest(expected_timestamps - unique_timestamps, 0) AS missing_timestamps,
    count(*) FILTER (records > 1) AS repeated_timestamps,
    count(*) FILTER (versions > 1) AS conflicting_timestamps
FROM (
    SELECT region_id, energy_type, timestamp_utc, count(*) AS records,
        count(DISTINCT value_mwh) AS versions
    FROM electricity_generation GROUP BY ALL
)
GROUP BY ALL
