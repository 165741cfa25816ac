-- Busiest minute of UTC day 2025-06-22 with the Listing and Search families.
WITH r AS (
  SELECT date_trunc('minute', log_date) AS b,
         CASE servicetype WHEN 'BAEMIN' THEN 'Baemin' WHEN 'RIDERS' THEN 'Riders' ELSE '' END AS svc,
         CASE WHEN regexp_matches(logtype, '.ListingLog$') THEN 'L'
              WHEN logtype IS NOT NULL THEN 'S' ELSE 'N' END AS ser
  FROM request_log
  WHERE env = 'RELEASE' AND log_dt IN ('2025-06-22', '2025-06-23')
    AND CAST(log_date AS DATE) = DATE '2025-06-22'
), t AS (
  SELECT 'Total' AS title, max(c) AS m FROM (SELECT b, count(b) AS c FROM r GROUP BY b)
  UNION ALL
  SELECT svc, max(c) FROM (SELECT b, svc, count(b) AS c FROM r GROUP BY b, svc) GROUP BY svc
  UNION ALL
  SELECT svc || CASE WHEN ser = 'L' THEN ' Listing' ELSE ' Search' END, max(c)
  FROM (SELECT b, svc, ser, count(b) AS c FROM r GROUP BY b, svc, ser)
  GROUP BY svc || CASE WHEN ser = 'L' THEN ' Listing' ELSE ' Search' END
)
SELECT title, CAST(max(m) AS BIGINT) AS max_request_cnt FROM t GROUP BY title ORDER BY title DESC
