WITH means AS (
  SELECT wthr_date, city, avg(avg_tmpr_c) AS m
  FROM hotel_weather WHERE wthr_date IS NOT NULL
  GROUP BY wthr_date, city
), ok AS (
  SELECT * FROM means WHERE m IS NOT NULL AND NOT isnan(m)
), warm AS (
  SELECT city, wthr_date, m, row_number() OVER (PARTITION BY city ORDER BY m DESC, wthr_date ASC) AS rn FROM ok
), cold AS (
  SELECT city, wthr_date, m, row_number() OVER (PARTITION BY city ORDER BY m ASC, wthr_date ASC) AS rn FROM ok
)
SELECT w.city, w.wthr_date AS warmest_date, w.m AS warmest_average,
       c.wthr_date AS coldest_date, c.m AS coldest_average
FROM warm w JOIN cold c ON w.city IS NOT DISTINCT FROM c.city
WHERE w.rn = 1 AND c.rn = 1
