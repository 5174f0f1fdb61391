-- uses: loadable_readings
WITH arrived AS (
    SELECT region_id, timestamp_utc, g.reading AS grid_load, r.reading AS residual_load,
        p.reading AS pumped_storage_consumption, g.date_string
    FROM (FROM loadable_readings WHERE series_name = 'grid_load') AS g
    LEFT JOIN (FROM loadable_readings WHERE series_name = 'residual_load') AS r
        USING (region_id, timestamp_utc)
    LEFT JOIN (FROM loadable_readings WHERE series_name = 'pumped_storage_consumption') AS p
        USING (region_id, timestamp_utc)
)
FROM arrived
UNION ALL
SELECT * EXCLUDE (loaded_at)
FROM grid_consumption AS kept
ANTI JOIN (SELECT DISTINCT region_id, year(timestamp_utc) AS year FROM arrived) AS years
    ON kept.region_id = years.region_id AND year(kept.timestamp_utc) = years.year
