SELECT city, count(DISTINCT id) AS hotels_count,
       avg(avg_tmpr_c) AS average_temperature,
       max(avg_tmpr_c) AS max_temperature,
       min(avg_tmpr_c) AS min_temperature
FROM hotel_weather
GROUP BY city
