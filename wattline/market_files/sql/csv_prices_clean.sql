-- uses: line_cells
SELECT file_id, line_no, region_id, start_local, end_local, start_utc, column_name AS zone,
    value AS price_eur_mwh
FROM readable_lines JOIN line_cells USING (file_id, line_no)
WHERE dataset = 'price' AND is_first
