-- uses: balance_hours
WITH exact AS (
    SELECT region_id, year, month, monthname(date) AS month_name,
        strftime(date, '%Y-%m') AS year_month, count(*) AS total_intervals,
        count(*) FILTER (surplus) AS surplus_intervals,
        count(*) FILTER (NOT surplus) AS non_surplus_intervals,
        100 * surplus_intervals / total_intervals AS surplus_pct,
        avg(price) FILTER (surplus) AS avg_price_surplus,
        avg(price) FILTER (NOT surplus) AS avg_price_non_surplus,
        round(avg_price_surplus + sign(avg_price_surplus) * 1e-9, 2)
            - round(avg_price_non_surplus + sign(avg_price_non_surplus) * 1e-9, 2)
            AS price_diff_surplus_vs_non,
        count(DISTINCT date) FILTER (surplus) AS surplus_days, count(DISTINCT date) AS total_days,
        100 * surplus_days / total_days AS surplus_days_pct
    FROM balance_hours WHERE in_study GROUP BY ALL
)
SELECT * REPLACE (
    round(surplus_pct + sign(surplus_pct) * 1e-9, 2) AS surplus_pct,
    round(avg_price_surplus + sign(avg_price_surplus) * 1e-9, 2) AS avg_price_surplus,
    round(avg_price_non_surplus + sign(avg_price_non_surplus) * 1e-9, 2) AS avg_price_non_surplus,
    round(price_diff_surplus_vs_non + sign(price_diff_surplus_vs_non) * 1e-9, 2)
        AS price_diff_surplus_vs_non,
    round(surplus_days_pct + sign(surplus_days_pct) * 1e-9, 2) AS surplus_days_pct
)
FROM exact
