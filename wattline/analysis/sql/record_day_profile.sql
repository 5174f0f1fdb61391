-- uses: market_frame
WITH records AS (
    SELECT DISTINCT ON (region_id) region_id, start_utc AS record_utc, re_share AS record_share
    FROM market_frame WHERE re_share IS NOT NULL ORDER BY re_share DESC, start_utc
)
SELECT region_id, start_utc, timezone('Europe/Berlin', timezone('UTC', start_utc)) AS start_local,
    record_utc::DATE AS record_day, 100 * record_share AS record_share_pct,
    start_utc = record_utc AS is_record, photovoltaics, wind_onshore, wind_offshore, lignite,
    fossil_gas, hard_coal, grid_load, re_share
FROM market_frame JOIN records USING (region_id)
WHERE start_utc::DATE = record_day
