-- The successful responses whose body is a JSON object with a list of items.
SELECT * EXCLUDE (body), if(json_valid(body), body, NULL)::JSON -> '$.series' AS items
FROM chunk_payloads
WHERE http_status = 200 AND json_type(items) = 'ARRAY'
