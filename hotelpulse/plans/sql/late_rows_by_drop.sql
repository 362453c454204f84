WITH d AS (
  SELECT wthr_date, city, year || '-' || month || '-' || day AS drop_key,
         wthr_year || '-' || wthr_month || '-' || wthr_day AS obs_day
  FROM hotel_weather
), g AS (
  SELECT wthr_date, city, drop_key, min(drop_key) OVER (PARTITION BY wthr_date, city) AS first_drop
  FROM (SELECT DISTINCT wthr_date, city, drop_key FROM d) x
)
SELECT r.drop_key, r.rows, r.late_rows, n.new_groups, n.revised_groups
FROM (SELECT drop_key, count(*) AS rows,
             count(*) FILTER (WHERE obs_day IS NOT NULL AND obs_day < drop_key) AS late_rows
      FROM d GROUP BY drop_key) r
JOIN (SELECT drop_key,
             count(*) FILTER (WHERE drop_key = first_drop) AS new_groups,
             count(*) FILTER (WHERE drop_key > first_drop) AS revised_groups
      FROM g GROUP BY drop_key) n ON n.drop_key = r.drop_key
