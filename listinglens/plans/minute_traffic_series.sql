-- Per-minute production rows per title on local partition day 2025-06-22.
WITH r AS (
  SELECT date_trunc('minute', log_date) AS minute,
         CASE servicetype WHEN 'BAEMIN' THEN 'Baemin' WHEN 'RIDERS' THEN 'Riders' ELSE '' END AS svc,
         CASE WHEN regexp_matches(logtype, '.ListingLog$') THEN 'Listing'
              WHEN regexp_matches(logtype, '.SearchLog$') THEN 'Search'
              WHEN regexp_matches(logtype, '.CurationLog$') THEN 'Curation'
              ELSE logtype END AS fam
  FROM request_log
  WHERE log_dt = '2025-06-22' AND log_hour BETWEEN 0 AND 23 AND env = 'RELEASE' AND log_date IS NOT NULL
)
SELECT 'Total' AS title, minute, count(*) AS cnt FROM r GROUP BY minute
UNION ALL SELECT svc, minute, count(*) FROM r GROUP BY svc, minute
UNION ALL SELECT svc || ' ' || fam, minute, count(*) FROM r GROUP BY svc || ' ' || fam, minute
