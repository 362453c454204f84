WITH main AS (
  SELECT id, wthr_date,
         list_sort(list(DISTINCT avg_tmpr_c) FILTER (WHERE avg_tmpr_c IS NOT NULL)) AS temps,
         bool_or(avg_tmpr_c IS NULL) AS null_t,
         list_sort(list(DISTINCT city) FILTER (WHERE city IS NOT NULL)) AS cities,
         bool_or(city IS NULL) AS null_c
  FROM hotel_weather
  WHERE id IS NOT NULL AND id <> '' AND wthr_date IS NOT NULL
  GROUP BY id, wthr_date
), drift AS (
  SELECT id, wthr_date,
         list_sort(list(DISTINCT avg_tmpr_c) FILTER (WHERE avg_tmpr_c IS NOT NULL)) AS temps,
         bool_or(avg_tmpr_c IS NULL) AS null_t,
         list_sort(list(DISTINCT city) FILTER (WHERE city IS NOT NULL)) AS cities,
         bool_or(city IS NULL) AS null_c
  FROM hotel_weather_drift
  WHERE id IS NOT NULL AND id <> '' AND wthr_date IS NOT NULL
  GROUP BY id, wthr_date
)
SELECT m.id, m.wthr_date,
       coalesce(m.temps, []::DOUBLE[]) AS main_temperatures, coalesce(d.temps, []::DOUBLE[]) AS drift_temperatures,
       coalesce(m.cities, []::VARCHAR[]) AS main_cities, coalesce(d.cities, []::VARCHAR[]) AS drift_cities
FROM main m JOIN drift d ON m.id = d.id AND m.wthr_date = d.wthr_date
WHERE coalesce(m.temps, []::DOUBLE[]) <> coalesce(d.temps, []::DOUBLE[]) OR m.null_t <> d.null_t
   OR coalesce(m.cities, []::VARCHAR[]) <> coalesce(d.cities, []::VARCHAR[]) OR m.null_c <> d.null_c
