-- uses: flanked_readings
WITH months AS (
    SELECT DISTINCT ON (region_id, energy_type, year, month) region_id, energy_type,
        year(berlin_date) AS year, month(berlin_date) AS month,
        4 * least(before_mwh, generation_mwh, after_mwh) AS mw, timestamp_utc
    FROM flanked_readings ORDER BY mw DESC, timestamp_utc
),
years AS (
    SELECT region_id, energy_type, year, max(mw) AS peak_mw,
        first(timestamp_utc ORDER BY mw DESC, timestamp_utc) AS peak_utc, count(*) AS covered_months
    FROM months GROUP BY ALL
),
comparisons AS (
    SELECT region_id, energy_type, later.year, earlier.year AS baseline_year,
        count(*) AS compared_months,
        100 * (max(later.mw) - max(earlier.mw)) / nullif(abs(max(earlier.mw)), 0) AS growth_pct
    FROM months AS later JOIN months AS earlier USING (region_id, energy_type, month)
    WHERE earlier.year < later.year GROUP BY ALL
)
FROM years
LEFT JOIN (
    SELECT DISTINCT ON (region_id, energy_type, year) * FROM comparisons ORDER BY baseline_year
) USING (region_id, energy_type, year)
