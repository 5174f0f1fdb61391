WITH lists AS (
    SELECT *, if(json_valid(body), body, NULL)::JSON -> '$.timestamps' AS entries
    FROM chunk_indexes WHERE http_status = 200
),
newest AS (
    FROM lists
    WHERE json_type(entries) = 'ARRAY'
        AND list_has_all(['BIGINT', 'UBIGINT'], json_type(entries, '$[*]'))
    QUALIFY row_number() OVER (
        PARTITION BY region_id, filter_id ORDER BY fetched_at DESC, fetch_id DESC) = 1
),
candidates AS (
    SELECT DISTINCT *, chunk_ms >= epoch_ms(TIMESTAMP '2019-01-01') AS inside
    FROM (SELECT region_id, filter_id, unnest(entries::BIGINT[]) AS chunk_ms FROM newest)
    WHERE chunk_ms <= epoch_ms(TIMESTAMP '2026-01-01')
)
SELECT region_id, filter_id, chunk_ms,
    inside OR chunk_ms = max(chunk_ms) FILTER (NOT inside) OVER series AS for_export
FROM candidates
WINDOW series AS (PARTITION BY region_id, filter_id)
QUALIFY for_export OR NOT bool_or(inside) OVER series
