SELECT 'day' AS grain, wthr_date, city, count(DISTINCT id) AS hotels_count, count(*) AS rows,
       avg(avg_tmpr_c) AS average_temperature, max(avg_tmpr_c) AS max_temperature,
       min(avg_tmpr_c) AS min_temperature
FROM hotel_weather GROUP BY wthr_date, city
UNION ALL
SELECT 'city' AS grain, CAST(NULL AS VARCHAR) AS wthr_date, city, count(DISTINCT id), count(*),
       avg(avg_tmpr_c), max(avg_tmpr_c), min(avg_tmpr_c)
FROM hotel_weather GROUP BY city
