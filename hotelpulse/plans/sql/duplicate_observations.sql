SELECT address, avg_tmpr_c, avg_tmpr_f, city, country, geoHash, id, latitude, longitude, name,
       wthr_date, wthr_year, wthr_month, wthr_day, year, month, day, count(*) AS occurrences
FROM hotel_weather
GROUP BY ALL
HAVING count(*) >= 2
