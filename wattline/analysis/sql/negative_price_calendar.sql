-- uses: last_price_lines
WITH counts AS (
    SELECT region_id, axis, bucket, count(*) AS occurrences
    FROM (
        SELECT region_id, unnest(['year', 'month', 'hour', 'weekday']) AS axis,
            unnest(string_split(strftime(start_local, '%Y %-m %-H %A'), ' ')) AS bucket
        FROM last_price_lines WHERE price_eur_mwh < 0
    )
    GROUP BY ALL
),
weekdays AS (
    SELECT DISTINCT region_id, 'weekday' AS axis,
        unnest([dayname(DATE '2024-01-01' + n::INT) FOR n IN range(7)]) AS bucket
    FROM counts
)
FROM counts FULL JOIN weekdays USING (region_id, axis, bucket)
