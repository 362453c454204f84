SELECT DISTINCT address, avg_tmpr_c, avg_tmpr_f, city, country, geoHash, id, latitude, longitude, name,
       wthr_date, wthr_year, wthr_month, wthr_day, year, month, day
FROM hotel_weather
