WITH days AS (
  SELECT city, CAST(wthr_date AS DATE) AS day, sum(avg_tmpr_c) AS total, count(*) AS n, max(avg_tmpr_c) AS highest
  FROM hotel_weather
  WHERE city IS NOT NULL AND isfinite(avg_tmpr_c)
    AND regexp_full_match(wthr_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(wthr_date AS DATE) IS NOT NULL
  GROUP BY ALL
), hot AS (
  SELECT * FROM days d
  WHERE 10 * (SELECT count(*) FROM days o WHERE o.city = d.city AND round(o.total / o.n, 6) >= round(d.total / d.n, 6))
     <= (SELECT count(*) FROM days o WHERE o.city = d.city)
), runs AS (
  SELECT *, day - CAST(row_number() OVER (PARTITION BY city ORDER BY day) AS INTEGER) AS run FROM hot
)
SELECT city, strftime(min(day), '%Y-%m-%d') AS first_date, strftime(max(day), '%Y-%m-%d') AS last_date,
       count(*) AS days, sum(total) / sum(n) AS average_temperature, max(highest) AS max_temperature
FROM runs
GROUP BY city, run
HAVING count(*) >= 3
