-- The downloaded generation values as raw rows.
-- uses: last_generation_lines
SELECT region_id, start_utc AS timestamp_utc, energy_type, value_mwh, category,
    timezone('Europe/Berlin', timezone('UTC', start_utc))::DATE::VARCHAR AS date_string
FROM (
    UNPIVOT last_generation_lines
    ON COLUMNS(* EXCLUDE (file_id, line_no, region_id, start_local, end_local, start_utc))
    INTO NAME energy_type VALUE value_mwh
)
LEFT JOIN series_catalog ON series_name = energy_type
