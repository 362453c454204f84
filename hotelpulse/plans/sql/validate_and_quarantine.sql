SELECT address, avg_tmpr_c, avg_tmpr_f, city, country, geoHash, id, latitude, longitude, name,
       wthr_date, wthr_year, wthr_month, wthr_day, year, month, day,
       CASE WHEN city IS NULL THEN 'null_city'
            WHEN wthr_date IS NULL OR NOT regexp_full_match(wthr_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN 'bad_date'
            WHEN id IS NULL OR id = '' THEN 'no_hotel'
            WHEN avg_tmpr_c IS NULL OR isnan(avg_tmpr_c) THEN 'bad_temperature'
       END AS reason
FROM hotel_weather
