-- Strictly active food categories.
SELECT det_cd AS category_id, cd_nm AS category_nm FROM codes WHERE main_cd = 'B0013' AND use_yn = 'Y'
