WITH named AS (
  SELECT city, lower(regexp_replace(nfc_normalize(city), '^\s+|\s+$', '', 'g')) AS normal_city
  FROM hotel_weather WHERE city IS NOT NULL
)
SELECT normal_city, list_sort(list(DISTINCT city)) AS variants, count(*) AS rows
FROM named
GROUP BY normal_city
HAVING count(DISTINCT city) >= 2
