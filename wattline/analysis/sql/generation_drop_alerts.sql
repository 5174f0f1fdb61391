-- uses: mart_energy_mix
SELECT region_id, energy_type, timestamp_utc, previous_mwh, generation_mwh,
    100 * (previous_mwh - generation_mwh) / previous_mwh AS drop_pct
FROM mart_energy_mix
JOIN (
    SELECT region_id, energy_type, timestamp_utc + INTERVAL 15 MINUTE AS timestamp_utc,
        generation_mwh AS previous_mwh
    FROM mart_energy_mix
) USING (region_id, energy_type, timestamp_utc)
WHERE previous_mwh >= 100 AND generation_mwh < previous_mwh / 2
