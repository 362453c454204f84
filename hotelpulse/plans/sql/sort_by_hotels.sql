SELECT CAST(row_number() OVER (ORDER BY hotels_count DESC, wthr_date ASC NULLS LAST, city ASC NULLS LAST) AS BIGINT) AS position,
       wthr_date, city, hotels_count
FROM (SELECT wthr_date, city, count(DISTINCT id) AS hotels_count
      FROM hotel_weather GROUP BY wthr_date, city) c
