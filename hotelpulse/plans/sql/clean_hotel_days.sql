WITH both_tables AS (
  SELECT id, wthr_date, wthr_year, wthr_month, wthr_day, city, avg_tmpr_c, 1 AS producer FROM hotel_weather
  UNION ALL
  SELECT id, wthr_date, wthr_year, wthr_month, wthr_day, city, avg_tmpr_c, 2 FROM hotel_weather_drift
), dated AS (
  SELECT nullif(id, '') AS id, producer, CASE WHEN isfinite(avg_tmpr_c) THEN avg_tmpr_c END AS t,
         nullif(regexp_replace(nfc_normalize(city), '^\s+|\s+$', '', 'g'), '') AS spelled,
         CASE WHEN regexp_full_match(wthr_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_cast(wthr_date AS date) IS NOT NULL THEN wthr_date
              WHEN try_cast(wthr_year || '-' || wthr_month || '-' || wthr_day AS date) IS NOT NULL
              THEN wthr_year || '-' || wthr_month || '-' || wthr_day END AS day
  FROM both_tables
), votes AS (
  SELECT spelled, count(DISTINCT id) AS n FROM dated WHERE spelled IS NOT NULL GROUP BY spelled
), names AS (
  SELECT spelled, first_value(spelled) OVER (PARTITION BY lower(spelled) ORDER BY n DESC, spelled) AS city FROM votes
), days AS (
  SELECT id, day, min(city) FILTER (producer = 1) AS city1, min(city) FILTER (producer = 2) AS city2,
         avg(DISTINCT t) FILTER (producer = 1) AS t1, avg(DISTINCT t) FILTER (producer = 2) AS t2
  FROM dated LEFT JOIN names USING (spelled)
  WHERE id IS NOT NULL AND day IS NOT NULL
  GROUP BY id, day
)
SELECT id, day AS wthr_date, coalesce(city1, city2) AS city, coalesce(t1, t2) AS avg_tmpr_c,
       CASE WHEN t1 IS NOT NULL THEN 'hotel_weather' WHEN t2 IS NOT NULL THEN 'hotel_weather_drift' END AS temperature_source
FROM days
