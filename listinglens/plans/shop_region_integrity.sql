-- Shops whose region or category codes do not fit the code table.
WITH s AS (SELECT det_cd, ref_1, ref_2 FROM codes WHERE main_cd = 'B0008'),
c AS (SELECT det_cd FROM codes WHERE main_cd = 'B0013')
SELECT DISTINCT shop_no, problem FROM (
  SELECT shop_no, 'null_region' AS problem FROM shops WHERE rgn1_cd IS NULL OR rgn2_cd IS NULL OR rgn3_cd IS NULL
  UNION ALL
  SELECT shop_no, 'unknown_small' FROM shops WHERE rgn3_cd IS NOT NULL AND rgn3_cd NOT IN (SELECT det_cd FROM s)
  UNION ALL
  SELECT h.shop_no, 'middle_mismatch' FROM shops h JOIN s ON h.rgn3_cd = s.det_cd WHERE s.ref_2 IS DISTINCT FROM h.rgn2_cd
  UNION ALL
  SELECT h.shop_no, 'large_mismatch' FROM shops h JOIN s ON h.rgn3_cd = s.det_cd WHERE s.ref_1 IS DISTINCT FROM h.rgn1_cd
  UNION ALL
  SELECT shop_no, 'unknown_category' FROM shops WHERE ct_cd IS NULL OR ct_cd NOT IN (SELECT det_cd FROM c)
)
