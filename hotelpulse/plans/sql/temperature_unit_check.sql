SELECT id, city, wthr_date, year, month, day, avg_tmpr_c, avg_tmpr_f, avg_tmpr_c * 1.8 + 32 AS expected_f
FROM hotel_weather
WHERE avg_tmpr_c IS NOT NULL AND avg_tmpr_f IS NOT NULL
  AND NOT isnan(avg_tmpr_c) AND NOT isnan(avg_tmpr_f)
  AND abs(avg_tmpr_f - (avg_tmpr_c * 1.8 + 32)) > 0.11
