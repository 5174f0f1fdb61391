-- uses: line_cells
SELECT file_id, position, column_name, count(line_no) AS line_count,
    count(*) FILTER (end_repaired) AS repaired_ends, line_count - count(value) AS missing_values,
    count(*) FILTER (value < 0) AS negative_values
FROM csv_header_columns LEFT JOIN line_cells USING (file_id, position, column_name)
GROUP BY ALL
