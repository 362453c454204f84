WITH named AS (
  SELECT id, city, latitude, longitude, latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AS located
  FROM hotel_weather
), lacking AS (
  SELECT id, count(*) AS rows_without_city FROM named WHERE id <> '' AND city IS NULL GROUP BY id
), usual AS (
  SELECT id, city FROM named WHERE id <> '' AND city IS NOT NULL GROUP BY id, city
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY count(*) DESC, city) = 1
), places AS (
  SELECT DISTINCT city, latitude AS lat, longitude AS lon FROM named WHERE located AND city IS NOT NULL
), wanted AS (
  SELECT DISTINCT id, latitude, longitude FROM named WHERE located AND id IN (SELECT id FROM lacking) AND id NOT IN (SELECT id FROM usual)
), distances AS (
  SELECT id, city, 2 * 6371 * asin(least(1, sqrt(sin(radians(latitude - lat) / 2) ** 2
                   + cos(radians(latitude)) * cos(radians(lat)) * sin(radians(longitude - lon) / 2) ** 2))) AS km
  FROM wanted CROSS JOIN places
), nearest AS (
  SELECT d.id, min(d.city) AS city, min(d.km) AS km
  FROM distances d JOIN (SELECT id, min(km) AS least FROM distances GROUP BY id) m ON m.id = d.id AND d.km <= m.least + 0.000001
  GROUP BY d.id
)
SELECT l.id, l.rows_without_city, coalesce(u.city, n.city) AS city,
       CASE WHEN u.city IS NOT NULL THEN 'hotel' WHEN n.city IS NOT NULL THEN 'nearest' END AS source,
       CASE WHEN u.city IS NULL THEN n.km END AS distance_km
FROM lacking l LEFT JOIN usual u USING (id) LEFT JOIN nearest n USING (id)
