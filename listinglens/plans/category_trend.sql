-- Main-service non-search production rows per category name and day over 2025-06-08..2025-06-22.
WITH l AS (
  SELECT log_dt, substr(nullif(regexp_extract(request, 'categoryId\W+[0-9]+'), ''), 13) AS cat
  FROM request_log
  WHERE env = 'RELEASE' AND servicetype = 'BAEMIN' AND logtype != 'BaeminSearchLog'
    AND log_dt BETWEEN '2025-06-08' AND '2025-06-22'
), c AS (SELECT det_cd, cd_nm FROM codes WHERE main_cd = 'B0013' AND (use_yn = 'Y' OR ref_13 = 'Y'))
SELECT l.log_dt, c.cd_nm AS category, count(c.cd_nm) AS cnt FROM l JOIN c ON l.cat = c.det_cd
GROUP BY ALL HAVING count(c.cd_nm) > 0 ORDER BY log_dt, cnt DESC
