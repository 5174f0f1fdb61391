-- The clocks change on the last Sundays of March and October, in the local hour from 02:00.
WITH written AS (
    SELECT file_id, line_no,
        try_strptime(trim(split_part(line_text, ';', 1)), '%b %d, %Y %I:%M %p') AS start_local,
        try_strptime(trim(split_part(line_text, ';', 2)), '%b %d, %Y %I:%M %p') AS written_end,
        hour(start_local) = 2 AND dayofweek(start_local) = 0 AND day(start_local) > 24 AS changes
    FROM export_lines WHERE line_no > 1
),
compared AS (
    SELECT *, start_local <= lag(start_local) OVER (
        PARTITION BY file_id, date_trunc('hour', start_local) ORDER BY line_no) AS falls_back
    FROM written
)
SELECT file_id, line_no, start_local, start_local + INTERVAL 15 MINUTE AS end_local,
    if(start_local IS NULL, NULL, written_end IS DISTINCT FROM end_local) AS end_repaired,
    CASE
        WHEN changes AND month(start_local) = 3 THEN start_local::DATE + INTERVAL 1 HOUR
        WHEN changes AND month(start_local) = 10
            THEN start_local - to_hours(if(bool_or(falls_back) OVER so_far, 1, 2))
        ELSE timezone('UTC', timezone('Europe/Berlin', start_local))
    END AS start_utc
FROM compared
WINDOW so_far AS (PARTITION BY file_id, date_trunc('hour', start_local) ORDER BY line_no)
