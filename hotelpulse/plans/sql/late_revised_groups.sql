WITH d AS (
  SELECT wthr_date, city, id, avg_tmpr_c, year || '-' || month || '-' || day AS drop_key,
         wthr_year || '-' || wthr_month || '-' || wthr_day AS obs_day
  FROM hotel_weather
), late AS (
  SELECT wthr_date, city, drop_key, count(*) AS late_rows
  FROM d WHERE obs_day IS NOT NULL AND obs_day < drop_key
  GROUP BY wthr_date, city, drop_key
)
SELECT l.drop_key, l.wthr_date, l.city, l.late_rows,
       count(DISTINCT x.id) FILTER (WHERE x.drop_key < l.drop_key) AS hotels_before,
       count(DISTINCT x.id) AS hotels_after,
       count(*) FILTER (WHERE x.drop_key < l.drop_key) AS rows_before,
       count(*) AS rows_after,
       avg(x.avg_tmpr_c) FILTER (WHERE x.drop_key < l.drop_key) AS average_before,
       avg(x.avg_tmpr_c) AS average_after
FROM late l
JOIN d x ON x.wthr_date IS NOT DISTINCT FROM l.wthr_date AND x.city IS NOT DISTINCT FROM l.city
        AND x.drop_key <= l.drop_key
GROUP BY l.drop_key, l.wthr_date, l.city, l.late_rows
HAVING count(*) FILTER (WHERE x.drop_key < l.drop_key) > 0
