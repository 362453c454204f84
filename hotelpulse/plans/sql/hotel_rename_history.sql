WITH named AS (
  SELECT id, name,
         min(CASE WHEN regexp_full_match(wthr_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN wthr_date END) AS first_date,
         max(CASE WHEN regexp_full_match(wthr_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN wthr_date END) AS last_date,
         count(*) AS rows
  FROM hotel_weather
  WHERE id IS NOT NULL AND id <> '' AND name IS NOT NULL
  GROUP BY id, name
)
SELECT id, name, first_date, last_date, rows
FROM named
WHERE id IN (SELECT id FROM named GROUP BY id HAVING count(*) >= 2)
