-- uses: last_generation_lines
WITH readings AS (
    SELECT region_id,
        CASE
            WHEN start_local::DATE BETWEEN '2023-03-15' AND '2023-04-14' THEN 'before'
            WHEN start_local::DATE BETWEEN '2023-04-16' AND '2023-05-15' THEN 'after'
        END AS period,
        unnest(['nuclear', 'lignite', 'hard_coal', 'fossil_gas', 'wind_onshore', 'photovoltaics'])
            AS energy_type,
        unnest([nuclear, lignite, hard_coal, fossil_gas, wind_onshore, photovoltaics]) AS value
    FROM last_generation_lines
)
SELECT region_id, period, energy_type, avg(value) AS mean_mwh,
    100 * mean_mwh / nullif(sum(mean_mwh) OVER (PARTITION BY region_id, period), 0) AS share_pct
FROM readings
WHERE period IS NOT NULL
GROUP BY region_id, period, energy_type
