-- uses: readable_lines
SELECT file_id, line_no, start_local,
    date_sub('minute', lag(start_local) OVER in_file, start_local) AS local_step_minutes,
    date_sub('minute', lag(start_utc) OVER in_file, start_utc) AS utc_step_minutes,
    ['overlap', 'clock_change', 'gap'][2 + sign(utc_step_minutes - 15)] AS kind
FROM readable_lines
WINDOW in_file AS (PARTITION BY file_id ORDER BY line_no)
QUALIFY local_step_minutes <> 15 OR utc_step_minutes <> 15
