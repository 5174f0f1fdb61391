WITH headings AS (
    SELECT file_id, generate_subscripts(string_split(line_text, ';'), 1) AS position,
        unnest(string_split(line_text, ';')) AS heading
    FROM export_lines WHERE line_no = 1
)
SELECT file_id, position, heading,
    trim(regexp_replace(lower(split_part(heading, ' [', 1)), '[^a-z0-9]+', '_', 'g'), '_')
        AS column_name,
    replace(lower(split_part(heading, ' [', 1)), ' ', '_') AS simple_name
FROM headings
WHERE position > 2
