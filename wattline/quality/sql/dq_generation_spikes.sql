-- uses: flanked_readings
SELECT region_id, energy_type, timestamp_utc, generation_mwh,
    (before_mwh + after_mwh) / 2 AS expected_mwh
FROM flanked_readings
WHERE generation_mwh >= 10 AND generation_mwh > 5 * greatest(abs(before_mwh), abs(after_mwh))
