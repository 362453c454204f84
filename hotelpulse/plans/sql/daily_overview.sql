SELECT wthr_date, count(*) AS rows, count(DISTINCT city) AS cities, count(DISTINCT id) AS hotels,
       avg(avg_tmpr_c) AS average_temperature
FROM hotel_weather
GROUP BY wthr_date
