SELECT CAST(NULL AS VARCHAR) AS address, avg_tmpr_c, CAST(NULL AS DOUBLE) AS avg_tmpr_f, city, country,
       geohash AS geoHash, id, latitude, longitude, name,
       wthr_date, wthr_year, wthr_month, wthr_day, year, month, day
FROM hotel_weather_drift
