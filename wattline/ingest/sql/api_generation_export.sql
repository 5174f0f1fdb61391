-- uses: exported_items
SELECT region_id, timestamp_utc, coalesce(COLUMNS(* EXCLUDE (region_id, timestamp_utc)), 0)
FROM (
    SELECT region_id, reading_utc AS timestamp_utc, series_name, reading
    FROM exported_items WHERE dataset = 'generation'
)
PIVOT (
    max(reading) FOR series_name IN (
        'biomass', 'hydropower', 'wind_offshore', 'wind_onshore', 'photovoltaics',
        'other_renewable', 'nuclear', 'lignite', 'hard_coal', 'fossil_gas',
        'hydro_pumped_storage', 'other_conventional')
)
