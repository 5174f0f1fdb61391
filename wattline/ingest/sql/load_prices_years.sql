-- uses: loadable_readings
WITH arrived AS (
    SELECT region_id, timestamp_utc, reading AS price_eur_mwh, series_name AS price_type,
        date_string
    FROM loadable_readings WHERE series_name = 'day_ahead'
)
FROM arrived
UNION ALL
SELECT * EXCLUDE (loaded_at)
FROM electricity_prices AS kept
ANTI JOIN (SELECT DISTINCT region_id, year(timestamp_utc) AS year FROM arrived) AS years
    ON kept.region_id = years.region_id AND year(kept.timestamp_utc) = years.year
