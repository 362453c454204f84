SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY average_temperature ASC, wthr_date ASC NULLS LAST, city ASC NULLS LAST) AS INTEGER) AS rank,
         wthr_date, city, average_temperature
  FROM (SELECT wthr_date, city, avg(avg_tmpr_c) AS average_temperature
        FROM hotel_weather GROUP BY wthr_date, city) m
  WHERE average_temperature IS NOT NULL AND NOT isnan(average_temperature)
) r
WHERE rank <= 10
