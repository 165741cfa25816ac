-- Per arrival partition: rows of an earlier local hour, the largest lag in hours and the earliest local instant.
WITH r AS (
  SELECT log_dt, log_hour, strptime(log_dt || ' ' || lpad(CAST(log_hour AS VARCHAR), 2, '0'), '%Y-%m-%d %H') AS ph,
         date_trunc('hour', log_date + INTERVAL 9 HOUR) AS lh, log_date + INTERVAL 9 HOUR AS local
  FROM request_log WHERE log_date IS NOT NULL
)
SELECT log_dt, log_hour, count(*) AS late_rows, CAST(max(date_diff('hour', lh, ph)) AS BIGINT) AS max_lag_hours,
       min(local) AS earliest
FROM r WHERE ph > lh GROUP BY ALL
