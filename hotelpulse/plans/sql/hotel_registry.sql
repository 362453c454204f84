WITH both_producers AS (
  SELECT id, name, address, city, country, latitude, longitude, geoHash, wthr_date FROM hotel_weather
  UNION ALL
  SELECT id, name, NULL, city, country, latitude, longitude, geohash, wthr_date FROM hotel_weather_drift
), seen AS (
  SELECT * EXCLUDE (wthr_date), latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude) AS located,
         CASE WHEN regexp_full_match(wthr_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN wthr_date END AS day
  FROM both_producers
  WHERE id <> ''
), placed AS (
  SELECT id, latitude, longitude, geoHash FROM seen WHERE located
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY day DESC NULLS LAST, latitude, longitude, geoHash NULLS LAST) = 1
), named AS (
  SELECT id,
         first(name ORDER BY day DESC NULLS LAST, name) FILTER (name IS NOT NULL) AS name,
         first(address ORDER BY day DESC NULLS LAST, address) FILTER (address IS NOT NULL) AS address,
         first(city ORDER BY day DESC NULLS LAST, city) FILTER (city IS NOT NULL) AS city,
         first(country ORDER BY day DESC NULLS LAST, country) FILTER (country IS NOT NULL) AS country,
         min(day) AS first_date, max(day) AS last_date
  FROM seen GROUP BY id
)
SELECT id, name, address, city, country, latitude, longitude, geoHash, first_date, last_date
FROM named LEFT JOIN placed USING (id)
