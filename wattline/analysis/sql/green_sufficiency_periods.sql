-- uses: market_frame
WITH quarters AS (
    SELECT *, unnest(['all', 'year', 'month']) AS period_type,
        unnest([0, year(start_utc), month(start_utc)]) AS period
    FROM market_frame
)
SELECT * REPLACE (
    round(green_sufficient_pct + sign(green_sufficient_pct) * 1e-9, 2) AS green_sufficient_pct,
    round(green_hours_per_day + sign(green_hours_per_day) * 1e-9, 2) AS green_hours_per_day,
    round(avg_renewable_share + sign(avg_renewable_share) * 1e-9, 2) AS avg_renewable_share,
    round(avg_residual_load + sign(avg_residual_load) * 1e-9, 2) AS avg_residual_load
)
FROM (
    SELECT region_id, period_type, period, count(*) AS total_count,
        count(*) FILTER (residual_load < 0) AS green_sufficient_count,
        100 * green_sufficient_count / total_count AS green_sufficient_pct,
        24 * green_sufficient_count / total_count AS green_hours_per_day,
        avg(100 * re_share) AS avg_renewable_share, avg(residual_load) AS avg_residual_load
    FROM quarters GROUP BY ALL
)
