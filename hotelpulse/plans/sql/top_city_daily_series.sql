WITH chosen AS (
  SELECT city FROM (
    SELECT city, row_number() OVER (ORDER BY count(DISTINCT id) DESC, city ASC NULLS LAST) AS rn
    FROM hotel_weather GROUP BY city) r
  WHERE rn <= 10
)
SELECT h.wthr_date, h.city, count(DISTINCT h.id) AS hotels_count,
       avg(h.avg_tmpr_c) AS average_temperature,
       max(h.avg_tmpr_c) AS max_temperature,
       min(h.avg_tmpr_c) AS min_temperature
FROM hotel_weather h
WHERE EXISTS (SELECT 1 FROM chosen c WHERE c.city IS NOT DISTINCT FROM h.city)
GROUP BY h.wthr_date, h.city
