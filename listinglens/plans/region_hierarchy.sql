-- Strict three-level region table: active levels, visible large region that parents the middle one.
SELECT s.det_cd AS small_cd, s.cd_nm AS small_nm, m.det_cd AS middle_cd, m.cd_nm AS middle_nm,
       g.det_cd AS large_cd, g.cd_nm AS large_nm
FROM codes s JOIN codes m ON s.ref_2 = m.det_cd JOIN codes g ON s.ref_1 = g.det_cd
WHERE s.main_cd = 'B0008' AND s.use_yn = 'Y' AND m.main_cd = 'B0007' AND m.use_yn = 'Y'
  AND g.main_cd = 'B0006' AND g.use_yn = 'Y' AND g.ref_9 = 'Y' AND m.ref_1 = g.det_cd
