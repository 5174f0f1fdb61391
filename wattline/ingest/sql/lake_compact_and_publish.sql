SELECT DISTINCT ON (region_id, series_name, reading_utc)
    region_id, series_name, reading_utc, dataset, year(reading_utc) AS year, reading, written_at
FROM lake_readings JOIN series_catalog USING (series_name)
WHERE reading_utc IS NOT NULL
ORDER BY written_at DESC, reading DESC NULLS LAST
