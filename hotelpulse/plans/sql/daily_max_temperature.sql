SELECT wthr_date, city, max(avg_tmpr_c) AS max_temperature FROM hotel_weather GROUP BY wthr_date, city
