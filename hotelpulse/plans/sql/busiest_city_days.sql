SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY rows DESC, wthr_date ASC NULLS LAST, city ASC NULLS LAST) AS INTEGER) AS rank,
         wthr_date, city, rows
  FROM (SELECT wthr_date, city, count(*) AS rows FROM hotel_weather GROUP BY wthr_date, city) c
) r
WHERE rank <= 10
