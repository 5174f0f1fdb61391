-- uses: line_cells
FROM (
    SELECT file_id, line_no, region_id, start_local, end_local, start_utc, column_name, value
    FROM readable_lines LEFT JOIN (FROM line_cells WHERE is_first) USING (file_id, line_no)
    WHERE dataset = 'generation'
)
PIVOT (
    max(value) FOR column_name IN (
        'biomass', 'hydropower', 'wind_offshore', 'wind_onshore', 'photovoltaics',
        'other_renewable', 'nuclear', 'lignite', 'hard_coal', 'fossil_gas',
        'hydro_pumped_storage', 'other_conventional')
)
