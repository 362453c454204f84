WITH means AS (
  SELECT city, wthr_date, avg(avg_tmpr_c) AS average_temperature,
         CAST(try_strptime(wthr_date, '%Y-%m-%d') AS DATE) AS d
  FROM hotel_weather
  WHERE avg_tmpr_c IS NOT NULL AND NOT isnan(avg_tmpr_c)
    AND regexp_full_match(wthr_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
  GROUP BY city, wthr_date
), baseline AS (
  SELECT m.city, m.wthr_date, m.average_temperature,
         count(o.average_temperature) AS n,
         avg(o.average_temperature) AS baseline_mean,
         stddev_samp(o.average_temperature) AS baseline_stddev
  FROM means m
  JOIN means o ON o.city IS NOT DISTINCT FROM m.city AND o.d <> m.d
   AND o.d BETWEEN m.d - INTERVAL 15 DAY AND m.d + INTERVAL 15 DAY
  WHERE m.d IS NOT NULL AND o.d IS NOT NULL
  GROUP BY m.city, m.wthr_date, m.average_temperature
)
SELECT city, wthr_date, average_temperature, baseline_mean, baseline_stddev,
       (average_temperature - baseline_mean) / baseline_stddev AS z_score
FROM baseline
WHERE n >= 7 AND baseline_stddev > 0 AND abs((average_temperature - baseline_mean) / baseline_stddev) > 3
