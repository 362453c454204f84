SELECT wthr_date, city, count(DISTINCT id) AS hotels_count
FROM hotel_weather
GROUP BY wthr_date, city
ORDER BY hotels_count DESC, wthr_date ASC NULLS LAST, city ASC NULLS LAST
