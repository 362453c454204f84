WITH r AS (
  SELECT strftime(timezone('UTC', ingested_at), '%Y-%m-%d') AS arrival_day,
         CASE WHEN wthr_year IS NOT NULL AND wthr_month IS NOT NULL AND wthr_day IS NOT NULL
              THEN date_diff('day',
                             make_date(CAST(wthr_year AS INTEGER), CAST(wthr_month AS INTEGER), CAST(wthr_day AS INTEGER)),
                             CAST(timezone('UTC', ingested_at) AS DATE)) END AS lag,
         source_file
  FROM hotel_weather_drift
)
SELECT arrival_day, count(*) AS rows, count(*) FILTER (WHERE lag >= 1) AS late_rows,
       CAST(max(lag) AS INTEGER) AS max_lag_days, count(DISTINCT source_file) AS files
FROM r
GROUP BY arrival_day
