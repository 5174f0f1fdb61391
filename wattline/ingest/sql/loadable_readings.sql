-- One lake reading per series and instant; null nuclear readings are dropped beforehand.
SELECT region_id, series_name, reading_utc AS timestamp_utc, reading,
    timezone('Europe/Berlin', timezone('UTC', reading_utc))::DATE::VARCHAR AS date_string
FROM lake_readings
WHERE reading_utc IS NOT NULL AND (series_name <> 'nuclear' OR reading IS NOT NULL)
QUALIFY row_number() OVER (
    PARTITION BY region_id, series_name, reading_utc
    ORDER BY written_at DESC, reading DESC NULLS LAST) = 1
