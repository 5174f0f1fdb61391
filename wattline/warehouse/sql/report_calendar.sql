-- Every local date that has generation, with the attributes that reports show.
-- uses: stg_generation
SELECT date, year(date) AS year, month(date) AS month, quarter(date) AS quarter,
    strftime(date, '%U')::INT AS week, dayofweek(date) + 1 AS day_of_week_num,
    dayname(date) AS day_of_week_name
FROM (SELECT DISTINCT berlin_date AS date FROM stg_generation)
