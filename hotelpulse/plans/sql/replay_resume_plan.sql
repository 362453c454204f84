WITH arch AS (
  SELECT year, month, day, count(*) AS archive_rows FROM hotel_weather GROUP BY year, month, day
), landed AS (
  SELECT year, month, day,
         sum(CASE WHEN committed THEN n_rows ELSE 0 END) AS landed_rows,
         sum(CASE WHEN NOT committed THEN n_rows ELSE 0 END) AS uncommitted_rows
  FROM landing_files GROUP BY year, month, day
), days AS (
  SELECT coalesce(a.year, l.year) AS year, coalesce(a.month, l.month) AS month, coalesce(a.day, l.day) AS day,
         CAST(coalesce(a.archive_rows, 0) AS BIGINT) AS archive_rows,
         CAST(coalesce(l.landed_rows, 0) AS BIGINT) AS landed_rows,
         CAST(coalesce(l.uncommitted_rows, 0) AS BIGINT) AS uncommitted_rows,
         CASE WHEN l.landed_rows IS NULL THEN 'copy'
              WHEN coalesce(l.landed_rows, 0) = coalesce(a.archive_rows, 0) AND coalesce(l.uncommitted_rows, 0) = 0 THEN 'done'
              ELSE 'repair' END AS status
  FROM arch a FULL OUTER JOIN landed l ON a.year = l.year AND a.month = l.month AND a.day = l.day
)
SELECT year, month, day, archive_rows, landed_rows, uncommitted_rows, status,
       CASE WHEN status <> 'done'
            THEN CAST(row_number() OVER (PARTITION BY status = 'done' ORDER BY year, month, day) AS INTEGER) END AS copy_order
FROM days
