SELECT wthr_date, geoHash, count(DISTINCT id) AS hotels_count, count(*) AS rows,
       avg(avg_tmpr_c) AS average_temperature, max(avg_tmpr_c) AS max_temperature,
       min(avg_tmpr_c) AS min_temperature
FROM hotel_weather
WHERE geoHash IS NOT NULL
GROUP BY wthr_date, geoHash
