SELECT energy_type, g.category, count(*) AS row_count, sum(value_mwh) AS generation_mwh,
    min(timestamp_utc) AS first_utc, max(timestamp_utc) AS last_utc, c.category AS catalog_category,
    CASE
        WHEN series_name IS NULL THEN 'unknown_type'
        WHEN g.category IS NOT DISTINCT FROM c.category THEN 'consistent'
        WHEN g.category IS NULL THEN 'missing_category'
        ELSE 'wrong_category'
    END AS finding
FROM electricity_generation AS g
LEFT JOIN series_catalog AS c ON series_name = energy_type AND dataset = 'generation'
GROUP BY ALL
