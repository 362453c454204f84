WITH d AS (
  SELECT *, year || '-' || month || '-' || day AS day_key,
         wthr_year || '-' || wthr_month || '-' || wthr_day AS obs_day
  FROM hotel_weather
), distinct_rows AS (
  SELECT day_key, count(*) AS n FROM (SELECT DISTINCT * FROM d) x GROUP BY day_key
)
SELECT d.day_key, count(*) AS rows, count(*) - any_value(r.n) AS repeated_rows,
       count(*) FILTER (WHERE obs_day IS NOT NULL AND obs_day < d.day_key) AS late_rows,
       count(DISTINCT id) AS hotels, count(DISTINCT city) AS cities,
       count(*) FILTER (WHERE avg_tmpr_c IS NULL) AS null_temperature_rows
FROM d JOIN distinct_rows r ON r.day_key = d.day_key
GROUP BY d.day_key
