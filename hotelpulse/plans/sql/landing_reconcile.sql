WITH cycles AS (
  SELECT cycle, min(year || '-' || month || '-' || day) AS day_key, count(*) AS files,
         sum(n_rows) AS landed_rows, bool_and(committed) AS committed,
         min(modified_at) AS first_written, max(modified_at) AS last_written
  FROM landing_files GROUP BY cycle
), arch AS (
  SELECT year || '-' || month || '-' || day AS day_key, count(*) AS archive_rows
  FROM hotel_weather GROUP BY year, month, day
)
SELECT c.cycle, c.day_key, c.files, CAST(c.landed_rows AS BIGINT) AS landed_rows,
       CAST(coalesce(a.archive_rows, 0) AS BIGINT) AS archive_rows, c.committed,
       c.first_written, c.last_written,
       c.committed AND c.landed_rows = coalesce(a.archive_rows, 0) AS complete
FROM cycles c LEFT JOIN arch a ON a.day_key = c.day_key
