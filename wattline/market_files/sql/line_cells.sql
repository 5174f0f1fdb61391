-- Each readable line's number under each heading of its file.
-- uses: readable_lines, csv_header_columns
WITH headings AS (
    SELECT *, position = min(position) OVER (PARTITION BY file_id, column_name) AS is_first
    FROM csv_header_columns
)
SELECT file_id, line_no, position, column_name, is_first, end_repaired,
    trim(string_split(line_text, ';')[position], ' ') AS field,
    if(decimal_mark = ',', translate(field, ',.', '.'), replace(field, ',', '')) AS plain,
    if(
        regexp_full_match(plain, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            AND isfinite(try_cast(plain AS DOUBLE)),
        try_cast(plain AS DOUBLE), NULL
    ) AS value
FROM readable_lines JOIN headings USING (file_id)
