-- uses: stg_generation
SELECT * EXCLUDE (window_start)
FROM stg_generation
LEFT JOIN (
    SELECT region_id, max(berlin_date) - 6 AS window_start
    FROM stg_generation WHERE loaded_at < '2025-01-01' GROUP BY ALL
) USING (region_id)
WHERE loaded_at < '2025-01-01' OR window_start IS NULL OR berlin_date >= window_start
