-- Active small regions with their active, visible large region.
SELECT s.det_cd AS small_cd, s.cd_nm AS small_nm, g.det_cd AS large_cd, g.cd_nm AS large_nm
FROM codes s JOIN codes g ON s.ref_1 = g.det_cd
WHERE s.main_cd = 'B0008' AND s.use_yn = 'Y' AND g.main_cd = 'B0006' AND g.use_yn = 'Y' AND g.ref_9 = 'Y'
