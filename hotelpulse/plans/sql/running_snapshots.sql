WITH d AS (
  SELECT wthr_date, city, id, avg_tmpr_c, year || '-' || month || '-' || day AS drop_key FROM hotel_weather
), drops AS (
  SELECT DISTINCT drop_key FROM d
)
SELECT s.drop_key, x.wthr_date, x.city, count(DISTINCT x.id) AS hotels_count,
       avg(x.avg_tmpr_c) AS average_temperature, max(x.avg_tmpr_c) AS max_temperature,
       min(x.avg_tmpr_c) AS min_temperature
FROM drops s JOIN d x ON x.drop_key <= s.drop_key
GROUP BY s.drop_key, x.wthr_date, x.city
