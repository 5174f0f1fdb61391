-- uses: loadable_readings
WITH arrived AS (
    SELECT region_id, timestamp_utc, series_name AS energy_type, reading, true AS is_new
    FROM loadable_readings JOIN series_catalog USING (series_name) WHERE dataset = 'generation'
),
stored AS (
    SELECT DISTINCT ON (region_id, timestamp_utc, energy_type) *, true AS is_old
    FROM electricity_generation ORDER BY loaded_at DESC, value_mwh DESC NULLS LAST
),
compared AS (
    FROM arrived FULL JOIN stored USING (region_id, timestamp_utc, energy_type)
    QUALIFY bool_or(is_new) OVER (PARTITION BY region_id, year(timestamp_utc))
)
SELECT region_id, energy_type, year(timestamp_utc) AS year,
    count(*) FILTER (is_old AND is_new AND reading IS NOT DISTINCT FROM value_mwh)
        AS unchanged_instants,
    count(*) FILTER (is_old AND is_new) - unchanged_instants AS revised_instants,
    count(*) - count(is_old) AS added_instants, count(*) - count(is_new) AS lost_instants
FROM compared
GROUP BY ALL
