SELECT id,
       list_sort(list(DISTINCT name) FILTER (WHERE name IS NOT NULL)) AS names,
       list_sort(list(DISTINCT city) FILTER (WHERE city IS NOT NULL)) AS cities,
       list_sort(list(DISTINCT country) FILTER (WHERE country IS NOT NULL)) AS countries,
       min(CASE WHEN regexp_full_match(wthr_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN wthr_date END) AS first_date,
       max(CASE WHEN regexp_full_match(wthr_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN wthr_date END) AS last_date
FROM hotel_weather
WHERE id IS NOT NULL AND id <> ''
GROUP BY id
HAVING count(DISTINCT name) >= 2 OR count(DISTINCT city) >= 2 OR count(DISTINCT country) >= 2
