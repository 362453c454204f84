SELECT wthr_date, city, count(*) AS rows FROM hotel_weather GROUP BY wthr_date, city
