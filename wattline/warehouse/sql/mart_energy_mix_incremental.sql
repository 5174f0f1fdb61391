-- uses: mix_by_run
SELECT * EXCLUDE (run, mark)
FROM mix_by_run
LEFT JOIN (
    SELECT region_id, max(timestamp_utc) AS mark FROM mix_by_run WHERE run = 'first' GROUP BY ALL
) USING (region_id)
WHERE run = if(timestamp_utc < mark, 'first', 'latest')
