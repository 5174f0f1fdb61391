WITH screened AS (
    SELECT region_id, series_name, written_at, reading_utc, reading, dataset,
        CASE
            WHEN reading_utc IS NULL THEN 'no_timestamp'
            WHEN dataset IS NULL THEN 'unknown_series'
            WHEN row_number() OVER (
                PARTITION BY region_id, series_name, reading_utc
                ORDER BY written_at DESC, reading DESC NULLS LAST) > 1 THEN 'repeat'
        END AS rejection
    FROM lake_readings LEFT JOIN series_catalog USING (series_name)
)
SELECT * EXCLUDE (dataset, rejection), rejection AS outcome, false AS after_gap
FROM screened WHERE rejection IS NOT NULL
UNION ALL
SELECT * EXCLUDE (dataset, rejection),
    CASE
        WHEN series_name = 'photovoltaics' AND reading <> 0
            AND hour(reading_utc) NOT BETWEEN 5 AND 21 THEN 'solar_at_night'
        WHEN dataset = 'generation'
            AND sum(reading) OVER (PARTITION BY region_id, reading_utc, dataset) < 0
            THEN 'negative_total'
        WHEN series_name = 'grid_load' AND reading <= 0 THEN 'load_not_positive'
        ELSE 'loaded'
    END,
    coalesce(reading_utc - lag(reading_utc) OVER series > INTERVAL 15 MINUTE, false)
FROM screened WHERE rejection IS NULL
WINDOW series AS (PARTITION BY region_id, series_name ORDER BY reading_utc)
