SELECT wthr_date, city, avg(avg_tmpr_c) AS average_temperature FROM hotel_weather GROUP BY wthr_date, city
