-- Courier listing production rows per district name on partition day 2025-06-22.
WITH l AS (
  SELECT substr(nullif(regexp_extract(request, 'subRegionId4User\W+[0-9]+'), ''), 19) AS small
  FROM request_log
  WHERE env = 'RELEASE' AND servicetype = 'RIDERS' AND logtype = 'RidersListingLog' AND log_dt = '2025-06-22'
), d AS (
  SELECT s.det_cd AS small_cd, m.cd_nm AS middle_nm FROM codes s JOIN codes m ON s.ref_2 = m.det_cd
  WHERE s.main_cd = 'B0008' AND s.use_yn = 'Y' AND m.main_cd = 'B0007' AND m.use_yn = 'Y' AND m.det_cd != '99999'
)
SELECT d.middle_nm AS district, count(d.middle_nm) AS cnt FROM l JOIN d ON l.small = d.small_cd
GROUP BY ALL ORDER BY cnt DESC, district
