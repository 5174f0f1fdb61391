-- uses: mart_energy_mix, report_calendar
SELECT region_id, date, c.year, c.month, c.quarter, week, day_of_week_name, energy_type, category,
    sum(generation_mwh) AS total_generation_mwh, avg(generation_mwh) AS avg_hourly_generation_mwh,
    max(generation_mwh) AS max_hourly_generation_mwh, count(DISTINCT hour_berlin) AS data_points,
    sum(generation_revenue_eur) AS total_revenue_eur, avg(generation_share_pct) AS avg_share_pct,
    round(100 * avg_share_pct + sign(avg_share_pct) * 1e-9, 2) AS share_pct_display,
    coalesce(list_position(['renewable', 'nuclear', 'fossil'], category), 4)
        AS energy_category_priority
FROM mart_energy_mix JOIN report_calendar AS c ON date = berlin_date
GROUP BY ALL
