-- uses: loadable_readings
WITH arrived AS (
    SELECT region_id, timestamp_utc, series_name AS energy_type, reading AS value_mwh, category,
        date_string
    FROM loadable_readings JOIN series_catalog USING (series_name)
    WHERE dataset = 'generation'
)
FROM arrived
UNION ALL
SELECT * EXCLUDE (loaded_at)
FROM electricity_generation AS kept
ANTI JOIN (SELECT DISTINCT region_id, year(timestamp_utc) AS year FROM arrived) AS years
    ON kept.region_id = years.region_id AND year(kept.timestamp_utc) = years.year
