-- uses: mart_energy_mix
WITH months AS (
    SELECT region_id, date_trunc('month', berlin_date)::DATE AS month_start, energy_type,
        sum(generation_mwh) AS generation_mwh,
        100 * sum(generation_mwh)
            / nullif(sum(sum(generation_mwh)) OVER (PARTITION BY region_id, month_start), 0)
            AS share_pct,
        sum(generation_revenue_eur)
            / nullif(sum(generation_mwh) FILTER (price_eur_mwh IS NOT NULL), 0)
            AS capture_price_eur_mwh
    FROM mart_energy_mix GROUP BY region_id, month_start, energy_type
)
SELECT months.*, months.share_pct - earlier.share_pct AS share_change_points
FROM months
LEFT JOIN months AS earlier
    ON months.region_id = earlier.region_id AND months.energy_type = earlier.energy_type
        AND months.month_start = earlier.month_start + INTERVAL 12 MONTH
