WITH days AS (
  SELECT DISTINCT id, CAST(try_strptime(wthr_date, '%Y-%m-%d') AS DATE) AS d
  FROM hotel_weather
  WHERE id IS NOT NULL AND regexp_full_match(wthr_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
), stepped AS (
  SELECT id, d, lag(d) OVER (PARTITION BY id ORDER BY d) AS prev FROM days WHERE d IS NOT NULL
)
SELECT id, strftime(prev + INTERVAL 1 DAY, '%Y-%m-%d') AS gap_start,
       strftime(d - INTERVAL 1 DAY, '%Y-%m-%d') AS gap_end,
       CAST(date_diff('day', prev, d) - 1 AS INTEGER) AS missing_days
FROM stepped
WHERE prev IS NOT NULL AND date_diff('day', prev, d) > 1
