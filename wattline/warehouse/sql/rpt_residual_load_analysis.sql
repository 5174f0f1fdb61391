-- uses: summary_days
WITH days AS (
    SELECT *, round(100 * ratio + sign(ratio) * 1e-9, 2) AS day_share,
        round(ratio + sign(ratio) * 1e-9, 4) AS day_ratio, unnest([true, false]) AS yearly
    FROM summary_days
)
SELECT * REPLACE (
    round(green_sufficient_pct + sign(green_sufficient_pct) * 1e-9, 2) AS green_sufficient_pct,
    round(avg_renewable_share_pct + sign(avg_renewable_share_pct) * 1e-9, 2)
        AS avg_renewable_share_pct,
    round(avg_residual_ratio + sign(avg_residual_ratio) * 1e-9, 4) AS avg_residual_ratio,
    round(avg_price_eur_mwh + sign(avg_price_eur_mwh) * 1e-9, 2) AS avg_price_eur_mwh,
    round(stddev_price_eur_mwh + sign(stddev_price_eur_mwh) * 1e-9, 2) AS stddev_price_eur_mwh
)
FROM (
    SELECT region_id, if(yearly, 'YEARLY', 'MONTHLY') AS report_type,
        if(yearly, strftime(date, '%Y'), strftime(date, '%Y-%m')) AS period,
        year::VARCHAR AS year_str, if(yearly, 'Full Year', monthname(date)) AS month_name,
        if(yearly, NULL, month) AS month_num, count(*) AS total_days,
        count(*) FILTER (green) AS green_sufficient_days,
        100 * green_sufficient_days / total_days AS green_sufficient_pct,
        avg(day_share) AS avg_renewable_share_pct, avg(day_ratio) AS avg_residual_ratio,
        min(day_ratio) FILTER (yearly) AS min_residual_ratio,
        max(day_ratio) FILTER (yearly) AS max_residual_ratio, avg(price) AS avg_price_eur_mwh,
        stddev_samp(price) FILTER (yearly) AS stddev_price_eur_mwh
    FROM days GROUP BY ALL
)
