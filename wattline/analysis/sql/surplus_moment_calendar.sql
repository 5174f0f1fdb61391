-- uses: market_frame
WITH moments AS (
    SELECT region_id, unnest(['utc', 'utc', 'berlin', 'berlin']) AS clock,
        unnest(['month', 'hour', 'month', 'hour']) AS axis,
        unnest([month(start_utc), hour(start_utc), month(wall), hour(wall)]) AS bucket, re_share
    FROM (SELECT *, timezone('Europe/Berlin', timezone('UTC', start_utc)) AS wall FROM market_frame)
),
slots AS (
    SELECT *, unnest(if(axis = 'month', range(1, 13), range(24))) AS bucket
    FROM (SELECT DISTINCT region_id, clock, axis FROM moments)
)
SELECT region_id, clock, axis, bucket, count(*) FILTER (re_share > 1) AS moments
FROM slots LEFT JOIN moments USING (region_id, clock, axis, bucket)
GROUP BY ALL
