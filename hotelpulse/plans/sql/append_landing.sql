SELECT address, avg_tmpr_c, avg_tmpr_f, city, country, geoHash, id, latitude, longitude, name,
       wthr_date, wthr_year, wthr_month, wthr_day, year, month, day
FROM hotel_weather, (VALUES ('01'), ('02'), ('02')) AS appended(d)
WHERE year = '2024' AND month = '07' AND day = appended.d
