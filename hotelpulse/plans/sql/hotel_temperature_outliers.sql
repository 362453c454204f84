WITH hotel_days AS (
  SELECT wthr_date, city, id, avg(avg_tmpr_c) AS temperature
  FROM hotel_weather
  WHERE id IS NOT NULL AND avg_tmpr_c IS NOT NULL AND NOT isnan(avg_tmpr_c)
  GROUP BY wthr_date, city, id
), others AS (
  SELECT h.wthr_date, h.city, h.id, h.temperature,
         count(o.temperature) AS n, avg(o.temperature) AS others_mean,
         stddev_samp(o.temperature) AS others_stddev
  FROM hotel_days h
  JOIN hotel_days o ON o.wthr_date IS NOT DISTINCT FROM h.wthr_date AND o.city IS NOT DISTINCT FROM h.city
   AND o.id <> h.id
  GROUP BY h.wthr_date, h.city, h.id, h.temperature
)
SELECT wthr_date, city, id, temperature, others_mean, others_stddev,
       (temperature - others_mean) / others_stddev AS z_score
FROM others
WHERE n >= 5 AND others_stddev > 0 AND abs((temperature - others_mean) / others_stddev) > 3
