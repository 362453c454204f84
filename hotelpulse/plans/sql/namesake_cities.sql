SELECT city, list_sort(list(DISTINCT country)) AS countries, count(DISTINCT id) AS hotels, count(*) AS rows
FROM hotel_weather
WHERE city IS NOT NULL AND country IS NOT NULL
GROUP BY city
HAVING count(DISTINCT country) >= 2
