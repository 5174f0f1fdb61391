-- uses: mart_energy_mix
WITH months AS (
    SELECT region_id, date_trunc('month', berlin_date)::DATE AS month_start,
        count(DISTINCT berlin_date) AS covered_days,
        sum(if(energy_type IN ('lignite', 'hard_coal'), generation_mwh, 0)) AS coal_mwh,
        sum(generation_mwh) AS total_mwh, 100 * coal_mwh / nullif(total_mwh, 0) AS coal_share_pct
    FROM mart_energy_mix GROUP BY ALL
),
baselines AS (
    SELECT DISTINCT ON (region_id) region_id, month_start AS baseline_month,
        covered_days AS baseline_days, coal_share_pct AS baseline_share
    FROM months
    WHERE coal_share_pct > 0 AND covered_days >= 7 AND year(month_start) BETWEEN 2019 AND 2025
    ORDER BY month_start
)
SELECT months.*, baseline_month, baseline_days,
    CASE WHEN month_start >= baseline_month
         THEN baseline_share * date_diff('month', month_start, DATE '2031-01-01')
             / date_diff('month', baseline_month, DATE '2031-01-01') END AS target_share_pct,
    coal_share_pct - target_share_pct AS points_behind_target
FROM months LEFT JOIN baselines USING (region_id)
WHERE region_id IN (SELECT region_id FROM months WHERE coal_share_pct > 0)
