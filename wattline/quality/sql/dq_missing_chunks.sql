-- uses: chunk_fetch_plan, usable_payloads
SELECT region_id, filter_id, chunk_ms, count(fetch_id) AS attempts,
    last(http_status ORDER BY fetched_at, fetch_id) AS last_status,
    max(fetched_at) AS last_fetched_at,
    CASE
        WHEN attempts = 0 THEN 'never_fetched'
        WHEN last_status IS NULL THEN 'timeout'
        WHEN last_status = 200 THEN 'bad_body'
        ELSE 'http_error'
    END AS reason
FROM (FROM chunk_fetch_plan ANTI JOIN usable_payloads USING (region_id, filter_id, chunk_ms))
LEFT JOIN chunk_payloads USING (region_id, filter_id, chunk_ms)
GROUP BY ALL
