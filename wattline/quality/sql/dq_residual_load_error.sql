-- uses: market_frame
SELECT region_id, count(*) AS intervals,
    intervals - count(computed_residual_load) AS missing_computed,
    intervals - count(residual_load) AS missing_published, count(residual_error) AS compared,
    avg(residual_error) AS mean_error, max(abs(residual_error)) AS max_abs_error
FROM market_frame
GROUP BY ALL
