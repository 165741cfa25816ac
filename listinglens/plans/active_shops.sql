-- Active, unblocked shops in an active category, with the category name.
SELECT s.shop_no, s.shop_nm, s.shop_owner_no, s.rgn1_cd, s.rgn2_cd, s.rgn3_cd, c.det_cd AS category_id, c.cd_nm AS category_nm
FROM shops s JOIN codes c ON s.ct_cd = c.det_cd
WHERE s.use_yn = 'Y' AND s.block_yn = 'N' AND c.main_cd = 'B0013' AND c.use_yn = 'Y'
