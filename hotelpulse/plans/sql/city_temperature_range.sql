SELECT city,
       max(CASE WHEN NOT isnan(avg_tmpr_c) THEN avg_tmpr_c END) AS max_temperature,
       min(CASE WHEN NOT isnan(avg_tmpr_c) THEN avg_tmpr_c END) AS min_temperature,
       max(CASE WHEN NOT isnan(avg_tmpr_c) THEN avg_tmpr_c END)
         - min(CASE WHEN NOT isnan(avg_tmpr_c) THEN avg_tmpr_c END) AS temperature_range,
       count(DISTINCT wthr_date) AS days
FROM hotel_weather
GROUP BY city
