SELECT wthr_date, rank, city, hotels_count FROM (
  SELECT wthr_date,
         CAST(row_number() OVER (PARTITION BY wthr_date ORDER BY hotels_count DESC, city ASC NULLS LAST) AS INTEGER) AS rank,
         city, hotels_count
  FROM (SELECT wthr_date, city, count(DISTINCT id) AS hotels_count
        FROM hotel_weather GROUP BY wthr_date, city) c
) r
WHERE rank <= 3
