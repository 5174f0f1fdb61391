-- Generation per hour and energy type in the study period, beside that hour's balance.
-- uses: stg_generation, balance_hours
SELECT *
FROM (
    SELECT region_id, berlin_date AS date, hour_berlin, energy_type,
        sum(generation_mwh) AS generation_mwh
    FROM stg_generation GROUP BY ALL
)
JOIN balance_hours USING (region_id, date, hour_berlin)
WHERE in_study
