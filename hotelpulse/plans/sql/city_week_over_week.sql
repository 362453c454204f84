WITH weekly AS (
  SELECT city,
         CAST(date_trunc('week', make_date(CAST(wthr_year AS INTEGER), CAST(wthr_month AS INTEGER),
                                           CAST(wthr_day AS INTEGER))) AS DATE) AS wk,
         count(DISTINCT id) AS hotels_count, avg(avg_tmpr_c) AS average_temperature
  FROM hotel_weather
  WHERE wthr_year IS NOT NULL AND wthr_month IS NOT NULL AND wthr_day IS NOT NULL
  GROUP BY ALL
)
SELECT w.city, strftime(w.wk, '%Y-%m-%d') AS week_start, w.hotels_count, w.average_temperature,
       p.hotels_count AS previous_hotels_count, p.average_temperature AS previous_average_temperature,
       w.hotels_count - p.hotels_count AS hotels_change,
       w.average_temperature - p.average_temperature AS temperature_change
FROM weekly w
LEFT JOIN weekly p ON p.city IS NOT DISTINCT FROM w.city AND p.wk = w.wk - INTERVAL 7 DAY
