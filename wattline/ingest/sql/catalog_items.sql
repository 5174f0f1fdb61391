-- The well-formed items of catalog series, null values included.
-- uses: usable_payloads
SELECT * EXCLUDE (item), (item ->> 0)::BIGINT AS ms, epoch_ms(ms) AS reading_utc,
    (item ->> 1)::DOUBLE AS reading
FROM (
    SELECT * EXCLUDE (items), unnest(items::JSON[]) AS item,
        generate_subscripts(items::JSON[], 1) AS place
    FROM usable_payloads
)
JOIN series_catalog USING (filter_id)
WHERE json_type(item, '$[0]') IN ('BIGINT', 'UBIGINT')
    AND json_type(item, '$[1]') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL')
