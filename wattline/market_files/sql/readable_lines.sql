-- The lines that have a start, with their times.
-- uses: csv_line_times
FROM export_lines JOIN csv_line_times USING (file_id, line_no) WHERE start_local IS NOT NULL
