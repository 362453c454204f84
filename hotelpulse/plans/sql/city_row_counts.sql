SELECT city, count(*) AS rows FROM hotel_weather GROUP BY city
