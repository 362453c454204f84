SELECT wthr_date, city,
       avg(avg_tmpr_c) AS average_temperature,
       max(avg_tmpr_c) AS max_temperature,
       min(avg_tmpr_c) AS min_temperature
FROM hotel_weather
GROUP BY wthr_date, city
