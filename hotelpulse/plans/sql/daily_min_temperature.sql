SELECT wthr_date, city, min(avg_tmpr_c) AS min_temperature FROM hotel_weather GROUP BY wthr_date, city
