-- uses: backfill_candidates, mart_energy_mix
SELECT region_id, energy_type, date_trunc('month', timestamp_utc)::DATE AS month_start,
    count(*) FILTER (abs(value_mwh - generation_mwh) < 0.005) AS equal_values,
    count(value_mwh - generation_mwh) - equal_values AS different_values,
    count(*) - count(generation_mwh) AS only_in_files,
    count(*) - count(value_mwh) AS only_in_warehouse,
    max(abs(value_mwh - generation_mwh)) AS max_abs_difference
FROM backfill_candidates FULL JOIN mart_energy_mix USING (region_id, timestamp_utc, energy_type)
GROUP BY ALL
