-- uses: balance_hours
SELECT * REPLACE (
    round(green_sufficient_pct + sign(green_sufficient_pct) * 1e-9, 2) AS green_sufficient_pct,
    round(avg_green_hours_per_day + sign(avg_green_hours_per_day) * 1e-9, 2)
        AS avg_green_hours_per_day,
    round(avg_green_hours_per_day_v2 + sign(avg_green_hours_per_day_v2) * 1e-9, 2)
        AS avg_green_hours_per_day_v2,
    round(days_with_green_pct + sign(days_with_green_pct) * 1e-9, 2) AS days_with_green_pct
)
FROM (
    SELECT region_id, '2019-2025' AS period, count(DISTINCT date) AS total_days,
        count(*) AS total_15min_intervals,
        count(*) FILTER (residual < 0) AS green_sufficient_intervals,
        100 * green_sufficient_intervals / count(*) AS green_sufficient_pct,
        green_sufficient_intervals / total_days / 4 AS avg_green_hours_per_day,
        24 * green_sufficient_intervals / count(*) AS avg_green_hours_per_day_v2,
        count(DISTINCT date) FILTER (residual < 0) AS days_with_some_green_hours,
        100 * days_with_some_green_hours / total_days AS days_with_green_pct,
        min(date) AS period_start_date, max(date) AS period_end_date
    FROM balance_hours WHERE in_study GROUP BY ALL
)
