WITH both_feeds AS (
  SELECT wthr_date, city, id, avg_tmpr_c FROM hotel_weather
  UNION ALL
  SELECT wthr_date, city, id, avg_tmpr_c FROM hotel_weather_drift
)
SELECT wthr_date, city, count(DISTINCT id) AS hotels_count, count(*) AS rows,
       avg(avg_tmpr_c) AS average_temperature, max(avg_tmpr_c) AS max_temperature,
       min(avg_tmpr_c) AS min_temperature
FROM both_feeds
GROUP BY wthr_date, city
