SELECT city, count(*) AS rows,
       count(DISTINCT CASE WHEN id IS NOT NULL THEN struct_pack(i := id, d := wthr_date) END) AS hotel_days,
       count(DISTINCT id) AS hotels,
       count(*) FILTER (WHERE id IS NULL) AS null_id_rows
FROM hotel_weather
GROUP BY city
