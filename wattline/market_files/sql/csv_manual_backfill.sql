-- uses: backfill_candidates
FROM backfill_candidates
ANTI JOIN electricity_generation USING (region_id, timestamp_utc, energy_type)
