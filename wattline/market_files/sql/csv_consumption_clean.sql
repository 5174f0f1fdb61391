-- uses: line_cells
FROM (
    SELECT file_id, line_no, region_id, start_local, end_local, start_utc, column_name, value
    FROM readable_lines LEFT JOIN (FROM line_cells WHERE is_first) USING (file_id, line_no)
    WHERE dataset = 'consumption'
)
PIVOT (max(value) FOR column_name IN ('grid_load', 'residual_load', 'pumped_storage_consumption'))
