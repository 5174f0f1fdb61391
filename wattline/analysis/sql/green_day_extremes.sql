-- uses: frame_days
SELECT region_id, 'greenest' AS ranking,
    row_number() OVER (PARTITION BY region_id ORDER BY green_sufficient_hours DESC, utc_date)
        AS day_rank,
    * EXCLUDE (region_id)
FROM frame_days QUALIFY day_rank <= 10
UNION ALL
SELECT region_id, 'least_green' AS ranking,
    row_number() OVER (PARTITION BY region_id ORDER BY green_sufficient_hours, utc_date)
        AS day_rank,
    * EXCLUDE (region_id)
FROM frame_days QUALIFY day_rank <= 10
