-- Listing requests and listable shops per district and active category.
WITH v AS (SELECT *, CASE WHEN json_valid(request) THEN request END AS rv
           FROM request_log WHERE env = 'RELEASE' AND logtype = 'BaeminListingLog'),
b AS (SELECT *, CASE WHEN json_type(rv) = 'OBJECT' THEN rv END AS body FROM v),
h AS (SELECT s.det_cd AS small_cd, m.det_cd AS middle_cd FROM codes s JOIN codes m ON s.ref_2 = m.det_cd JOIN codes g ON s.ref_1 = g.det_cd
      WHERE s.main_cd = 'B0008' AND s.use_yn = 'Y' AND m.main_cd = 'B0007' AND m.use_yn = 'Y'
        AND g.main_cd = 'B0006' AND g.use_yn = 'Y' AND g.ref_9 = 'Y' AND m.ref_1 = g.det_cd),
c AS (SELECT det_cd AS category_id FROM codes WHERE main_cd = 'B0013' AND use_yn = 'Y'),
r AS (SELECT h.middle_cd, c.category_id, count(*) AS requests,
             count(*) FILTER (WHERE body->>'$.page.from' = '0' AND coalesce(len(resultshops), 0) = 0) AS unserved
      FROM b JOIN h ON h.small_cd = b.body->>'$.subRegionId4User' JOIN c ON c.category_id = b.body->>'$.categoryId' GROUP BY ALL),
s AS (SELECT rgn2_cd AS middle_cd, ct_cd AS category_id, count(*) AS shops FROM shops
      WHERE use_yn = 'Y' AND block_yn = 'N' AND ct_cd IN (FROM c) AND rgn2_cd IN (SELECT middle_cd FROM h) GROUP BY ALL)
SELECT middle_cd, category_id, coalesce(requests, 0) AS requests, coalesce(unserved, 0) AS unserved, coalesce(shops, 0) AS shops,
       CASE WHEN shops > 0 THEN coalesce(requests, 0) / shops::DOUBLE END AS requests_per_shop
FROM r FULL JOIN s USING (middle_cd, category_id)
