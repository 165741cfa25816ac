-- Main-service non-search production rows per province name on partition day 2025-06-22;
-- provinces without a name count 0.
WITH l AS (
  SELECT substr(nullif(regexp_extract(request, 'subRegionId4User\W+[0-9]+'), ''), 19) AS small
  FROM request_log
  WHERE env = 'RELEASE' AND servicetype = 'BAEMIN' AND logtype != 'BaeminSearchLog' AND log_dt = '2025-06-22'
), p AS (
  SELECT s.det_cd AS small_cd, g.cd_nm AS large_nm FROM codes s JOIN codes g ON s.ref_1 = g.det_cd
  WHERE s.main_cd = 'B0008' AND s.use_yn = 'Y' AND g.main_cd = 'B0006' AND g.use_yn = 'Y' AND g.ref_9 = 'Y'
)
SELECT p.large_nm AS province, count(p.large_nm) AS cnt FROM l JOIN p ON l.small = p.small_cd
GROUP BY ALL ORDER BY cnt DESC
