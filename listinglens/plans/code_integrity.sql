-- Region codes whose parent pointers are missing or disagree.
WITH r AS (SELECT * FROM codes WHERE main_cd IN ('B0007', 'B0008')),
l AS (SELECT DISTINCT det_cd FROM codes WHERE main_cd = 'B0006'),
m AS (SELECT det_cd, ref_1 FROM codes WHERE main_cd = 'B0007')
SELECT DISTINCT main_cd, det_cd, problem FROM (
  SELECT r.main_cd, r.det_cd, 'missing_large' AS problem FROM r WHERE r.ref_1 IS NULL OR r.ref_1 NOT IN (SELECT det_cd FROM l)
  UNION ALL
  SELECT r.main_cd, r.det_cd, 'missing_middle' FROM r WHERE r.main_cd = 'B0008' AND (r.ref_2 IS NULL OR r.ref_2 NOT IN (SELECT det_cd FROM m))
  UNION ALL
  SELECT r.main_cd, r.det_cd, 'parent_mismatch' FROM r JOIN m ON r.ref_2 = m.det_cd
  WHERE r.main_cd = 'B0008' AND m.ref_1 IS DISTINCT FROM r.ref_1
)
