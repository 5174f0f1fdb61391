-- uses: mart_energy_mix, report_calendar
WITH days AS (
    SELECT region_id, berlin_date AS date,
        coalesce(sum(generation_mwh) FILTER (category = 'renewable'), 0) AS renewable_gen_mwh,
        sum(generation_mwh) AS total_gen_mwh,
        100 * renewable_gen_mwh / nullif(total_gen_mwh, 0) AS pct
    FROM mart_energy_mix GROUP BY ALL
)
SELECT * REPLACE (
    round(renewable_share_pct_display + sign(renewable_share_pct_display) * 1e-9, 2)
        AS renewable_share_pct_display,
    round(renewable_share_7day_avg_pct + sign(renewable_share_7day_avg_pct) * 1e-9, 2)
        AS renewable_share_7day_avg_pct,
    round(renewable_share_30day_avg_pct + sign(renewable_share_30day_avg_pct) * 1e-9, 2)
        AS renewable_share_30day_avg_pct,
    round(monthly_renewable_avg_pct + sign(monthly_renewable_avg_pct) * 1e-9, 2)
        AS monthly_renewable_avg_pct,
    round(yearly_renewable_avg_pct + sign(yearly_renewable_avg_pct) * 1e-9, 2)
        AS yearly_renewable_avg_pct,
    round(daily_change_pct + sign(daily_change_pct) * 1e-9, 2) AS daily_change_pct
)
FROM (
    SELECT region_id, date, year, month, quarter, week, day_of_week_name, renewable_gen_mwh,
        total_gen_mwh, pct AS renewable_share_pct_display,
        avg(pct) OVER (by_date ROWS 6 PRECEDING) AS renewable_share_7day_avg_pct,
        avg(pct) OVER (by_date ROWS 29 PRECEDING) AS renewable_share_30day_avg_pct,
        avg(pct) OVER (PARTITION BY region_id, year, month) AS monthly_renewable_avg_pct,
        avg(pct) OVER (PARTITION BY region_id, year) AS yearly_renewable_avg_pct,
        pct - lag(pct) OVER by_date AS daily_change_pct
    FROM days JOIN report_calendar USING (date)
    WINDOW by_date AS (PARTITION BY region_id ORDER BY date)
)
