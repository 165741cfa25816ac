-- Active small regions with their active middle region other than 99999.
SELECT s.det_cd AS small_cd, m.det_cd AS middle_cd, m.cd_nm AS middle_nm
FROM codes s JOIN codes m ON s.ref_2 = m.det_cd
WHERE s.main_cd = 'B0008' AND s.use_yn = 'Y' AND m.main_cd = 'B0007' AND m.use_yn = 'Y' AND m.det_cd != '99999'
