WITH kept AS (
  SELECT year, month, day, min(cycle) AS kept_cycle
  FROM landing_files WHERE committed GROUP BY year, month, day
)
SELECT f.file_path, f.cycle, f.year || '-' || f.month || '-' || f.day AS day_key,
       CASE WHEN NOT f.committed THEN 'uncommitted' ELSE 'repeated_day' END AS reason, f.n_rows
FROM landing_files f LEFT JOIN kept k ON f.year = k.year AND f.month = k.month AND f.day = k.day
WHERE NOT f.committed OR f.cycle > k.kept_cycle
