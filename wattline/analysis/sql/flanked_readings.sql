-- The current generation readings that have a neighbour a quarter-hour before and after.
-- uses: mart_energy_mix
SELECT region_id, energy_type, timestamp_utc, berlin_date, generation_mwh, before_mwh, after_mwh
FROM mart_energy_mix
JOIN (
    SELECT region_id, energy_type, timestamp_utc + INTERVAL 15 MINUTE AS timestamp_utc,
        generation_mwh AS before_mwh
    FROM mart_energy_mix
) USING (region_id, energy_type, timestamp_utc)
JOIN (
    SELECT region_id, energy_type, timestamp_utc - INTERVAL 15 MINUTE AS timestamp_utc,
        generation_mwh AS after_mwh
    FROM mart_energy_mix
) USING (region_id, energy_type, timestamp_utc)
