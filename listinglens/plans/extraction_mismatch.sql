-- Rows per day and field where the legacy pattern and the JSON reading disagree.
WITH v AS (SELECT *, CASE WHEN json_valid(request) THEN request END AS valid FROM request_log),
b AS (SELECT *, CASE WHEN json_type(valid) = 'OBJECT' THEN valid END AS body FROM v),
k AS (
  SELECT log_dt,
         substr(nullif(regexp_extract(request, 'subRegionId4User\W+[0-9]+'), ''), 19) AS sr,
         body->>'$.subRegionId4User' AS sj,
         substr(nullif(regexp_extract(request, 'categoryId\W+[0-9]+'), ''), 13) AS cr,
         body->>'$.categoryId' AS cj
  FROM b
), u AS (
  SELECT log_dt, 'subRegionId4User' AS field, sr AS rx, sj AS js FROM k
  UNION ALL SELECT log_dt, 'categoryId', cr, cj FROM k
)
SELECT log_dt, field, count(*) AS mismatches, count(*) FILTER (WHERE rx IS NULL) AS regex_null,
       count(*) FILTER (WHERE js IS NULL) AS json_null
FROM u WHERE rx IS DISTINCT FROM js GROUP BY ALL
