-- uses: current_consumption
WITH marked AS (
    SELECT *,
        lag(residual_load) OVER series < 0
            AND lag(timestamp_utc) OVER series = timestamp_utc - INTERVAL 15 MINUTE AS continues
    FROM current_consumption
    WINDOW series AS (PARTITION BY region_id ORDER BY timestamp_utc)
),
numbered AS (
    SELECT *, sum(if(continues, 0, 1)) OVER (PARTITION BY region_id ORDER BY timestamp_utc) AS spell
    FROM marked WHERE residual_load < 0
)
SELECT region_id, min(timestamp_utc) AS start_utc,
    max(timestamp_utc) + INTERVAL 15 MINUTE AS end_utc, count(*) AS intervals,
    sum(-residual_load) AS surplus_mwh, 4 * max(-residual_load) AS peak_surplus_mw
FROM numbered
GROUP BY region_id, spell
