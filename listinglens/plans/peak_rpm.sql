-- Busiest minute of local partition day 2025-06-22 per title (total, service, service + family).
WITH r AS (
  SELECT date_trunc('minute', log_date) AS b,
         CASE servicetype WHEN 'BAEMIN' THEN 'Baemin' WHEN 'RIDERS' THEN 'Riders' ELSE '' END AS svc,
         CASE WHEN regexp_matches(logtype, '.ListingLog$') THEN 'Listing'
              WHEN regexp_matches(logtype, '.SearchLog$') THEN 'Search'
              WHEN regexp_matches(logtype, '.CurationLog$') THEN 'Curation'
              ELSE logtype END AS fam
  FROM request_log
  WHERE log_dt = '2025-06-22' AND log_hour BETWEEN 0 AND 23 AND env = 'RELEASE'
), t AS (
  SELECT 'Total' AS title, max(c) AS m FROM (SELECT b, count(b) AS c FROM r GROUP BY b)
  UNION ALL
  SELECT svc, max(c) FROM (SELECT b, svc, count(b) AS c FROM r GROUP BY b, svc) GROUP BY svc
  UNION ALL
  SELECT svc || ' ' || fam, max(c) FROM (SELECT b, svc, fam, count(b) AS c FROM r GROUP BY b, svc, fam)
  GROUP BY svc || ' ' || fam
)
SELECT title, CAST(max(m) AS BIGINT) AS max_request_cnt FROM t GROUP BY title ORDER BY title NULLS LAST
