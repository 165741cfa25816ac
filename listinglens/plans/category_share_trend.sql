-- Each category's share of a province's main-service non-search requests per day, beside a week earlier.
WITH l AS (
  SELECT log_dt, substr(nullif(regexp_extract(request, 'subRegionId4User\W+[0-9]+'), ''), 19) AS small,
         substr(nullif(regexp_extract(request, 'categoryId\W+[0-9]+'), ''), 13) AS cat
  FROM request_log
  WHERE env = 'RELEASE' AND servicetype = 'BAEMIN' AND logtype != 'BaeminSearchLog'
), p AS (
  SELECT s.det_cd AS small_cd, g.cd_nm AS large_nm FROM codes s JOIN codes g ON s.ref_1 = g.det_cd
  WHERE s.main_cd = 'B0008' AND s.use_yn = 'Y' AND g.main_cd = 'B0006' AND g.use_yn = 'Y' AND g.ref_9 = 'Y'
), c AS (SELECT det_cd, cd_nm FROM codes WHERE main_cd = 'B0013' AND (use_yn = 'Y' OR ref_13 = 'Y')),
k AS (
  SELECT l.log_dt, p.large_nm AS province, c.cd_nm AS category, count(c.cd_nm) AS cnt
  FROM l JOIN p ON l.small = p.small_cd JOIN c ON l.cat = c.det_cd
  GROUP BY l.log_dt, p.large_nm, c.cd_nm HAVING count(c.cd_nm) > 0
), s AS (SELECT *, cnt / sum(cnt) OVER (PARTITION BY log_dt, province) AS share FROM k)
SELECT a.log_dt, a.province, a.category, a.cnt, a.share, b.share AS prev_share, a.share - b.share AS change
FROM s a LEFT JOIN s b
  ON b.log_dt = strftime(CAST(a.log_dt AS DATE) - INTERVAL 7 DAY, '%Y-%m-%d')
 AND a.province IS NOT DISTINCT FROM b.province AND a.category = b.category
