SELECT year || '-' || month || '-' || day AS day_key,
       count(*) AS rows,
       count(*) FILTER (WHERE id IS NULL) AS null_id,
       count(*) FILTER (WHERE id = '') AS empty_id,
       count(*) FILTER (WHERE city IS NULL) AS null_city,
       count(*) FILTER (WHERE avg_tmpr_c IS NULL) AS null_temperature,
       count(*) FILTER (WHERE isnan(avg_tmpr_c)) AS nan_temperature,
       count(*) FILTER (WHERE wthr_date IS NULL OR NOT regexp_full_match(wthr_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')) AS bad_date,
       count(*) FILTER (WHERE avg_tmpr_c IS NOT NULL AND avg_tmpr_f IS NOT NULL
                          AND NOT isnan(avg_tmpr_c) AND NOT isnan(avg_tmpr_f)
                          AND abs(avg_tmpr_f - (avg_tmpr_c * 1.8 + 32)) > 0.11) AS unit_mismatch,
       count(*) FILTER (WHERE latitude IS NULL OR longitude IS NULL) AS no_coordinates
FROM hotel_weather
GROUP BY year, month, day
