-- uses: frame_days
SELECT region_id, count(*) AS total_days,
    count(*) FILTER (green_sufficient_hours = 24) AS full_green_days,
    count(*) FILTER (green_sufficient_hours NOT IN (0, 24)) AS partly_green_days,
    count(*) FILTER (green_sufficient_hours = 0) AS zero_green_days
FROM frame_days
GROUP BY ALL
