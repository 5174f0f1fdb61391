-- uses: generation_cells
WITH cells AS (
    SELECT region_id, energy_type, generation_mwh, coalesce(demand, 0) AS demand,
        unnest(['DAILY', 'MONTHLY', 'YEARLY']) AS granularity,
        unnest([date, last_day(date), make_date(year, 12, 31)]) AS ends
    FROM generation_cells
)
SELECT region_id, granularity, ends AS date, energy_type, year(ends) AS year,
    if(granularity = 'YEARLY', year(ends), month(ends)) AS month,
    if(granularity = 'YEARLY', strftime(ends, '%Y'), strftime(ends, '%b')) AS month_short,
    if(granularity = 'DAILY', dayofweek(ends) + 1, NULL) AS day_of_week_num,
    if(granularity = 'DAILY', dayname(ends), NULL) AS day_of_week_name,
    sum(generation_mwh) AS total_generation_mwh, avg(demand) AS avg_grid_load_mwh
FROM cells
GROUP BY ALL
