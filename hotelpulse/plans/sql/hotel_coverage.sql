SELECT id, count(*) AS rows, count(DISTINCT wthr_date) AS days,
       min(CASE WHEN regexp_full_match(wthr_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN wthr_date END) AS first_date,
       max(CASE WHEN regexp_full_match(wthr_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN wthr_date END) AS last_date,
       count(DISTINCT city) AS cities
FROM hotel_weather
WHERE id IS NOT NULL
GROUP BY id
