WITH seen AS (
  SELECT DISTINCT city, wthr_year || '-' || wthr_month AS month, id
  FROM hotel_weather
  WHERE wthr_year IS NOT NULL AND wthr_month IS NOT NULL AND id IS NOT NULL
), per_month AS (
  SELECT s.city, s.month, count(*) AS hotels, count(p.id) AS retained_hotels
  FROM seen s
  LEFT JOIN seen p ON p.city IS NOT DISTINCT FROM s.city AND p.id = s.id
   AND strftime(CAST(p.month || '-01' AS DATE) + INTERVAL 1 MONTH, '%Y-%m') = s.month
  GROUP BY s.city, s.month
)
SELECT m.city, m.month, m.hotels, coalesce(p.hotels, 0) AS previous_hotels, m.retained_hotels
FROM per_month m
LEFT JOIN per_month p ON p.city IS NOT DISTINCT FROM m.city
 AND strftime(CAST(p.month || '-01' AS DATE) + INTERVAL 1 MONTH, '%Y-%m') = m.month
