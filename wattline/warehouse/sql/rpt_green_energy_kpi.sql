-- uses: summary_days
SELECT * REPLACE (
    round(green_sufficient_pct + sign(green_sufficient_pct) * 1e-9, 2) AS green_sufficient_pct,
    round(avg_renewable_share_pct + sign(avg_renewable_share_pct) * 1e-9, 2)
        AS avg_renewable_share_pct,
    round(avg_balance_gap_mwh + sign(avg_balance_gap_mwh) * 1e-9, 2) AS avg_balance_gap_mwh,
    round(avg_price_eur_mwh + sign(avg_price_eur_mwh) * 1e-9, 2) AS avg_price_eur_mwh,
    round(green_pct_in_period + sign(green_pct_in_period) * 1e-9, 2) AS green_pct_in_period
)
FROM (
    SELECT region_id, 'FULL_PERIOD' AS metric_type, count(*) AS total_days,
        count(*) FILTER (green) AS green_sufficient_days,
        100 * green_sufficient_days / total_days AS green_sufficient_pct,
        avg(100 * ratio) AS avg_renewable_share_pct, avg(net) AS avg_balance_gap_mwh,
        avg(price) AS avg_price_eur_mwh
    FROM summary_days GROUP BY region_id
    UNION ALL BY NAME
    SELECT region_id, 'LATEST_YEAR' AS metric_type, count(*) AS days_in_period,
        count(*) FILTER (green) AS green_days_in_period,
        100 * green_days_in_period / days_in_period AS green_pct_in_period
    FROM (FROM summary_days QUALIFY year = max(year) OVER (PARTITION BY region_id))
    GROUP BY region_id
)
