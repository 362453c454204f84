SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY hotels_count DESC, city ASC NULLS LAST) AS INTEGER) AS rank,
         city, hotels_count, average_temperature, max_temperature, min_temperature
  FROM (SELECT city, count(DISTINCT id) AS hotels_count,
               avg(avg_tmpr_c) AS average_temperature,
               max(avg_tmpr_c) AS max_temperature,
               min(avg_tmpr_c) AS min_temperature
        FROM hotel_weather GROUP BY city) s
) r
WHERE rank <= 10
