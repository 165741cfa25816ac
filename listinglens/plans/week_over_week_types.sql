-- Daily production rows per service and type beside the count one week earlier.
WITH d AS (SELECT log_dt, servicetype, logtype, count(*) AS cnt FROM request_log WHERE env = 'RELEASE' GROUP BY ALL)
SELECT a.log_dt, a.servicetype, a.logtype, a.cnt, CAST(coalesce(b.cnt, 0) AS BIGINT) AS prev_cnt,
       CASE WHEN coalesce(b.cnt, 0) = 0 THEN NULL ELSE (a.cnt - b.cnt) / b.cnt::DOUBLE END AS change
FROM d a LEFT JOIN d b
  ON b.log_dt = strftime(CAST(a.log_dt AS DATE) - INTERVAL 7 DAY, '%Y-%m-%d')
 AND a.servicetype IS NOT DISTINCT FROM b.servicetype AND a.logtype IS NOT DISTINCT FROM b.logtype
