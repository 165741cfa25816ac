-- Per listable shop and local day: candidate listing requests, how many showed it, and the rate.
WITH v AS (SELECT row_number() OVER () AS rid, *, CASE WHEN json_valid(request) THEN request END AS rv
           FROM request_log WHERE env = 'RELEASE' AND logtype = 'BaeminListingLog'),
b AS (SELECT *, CASE WHEN json_type(rv) = 'OBJECT' THEN rv END AS body FROM v),
h AS (SELECT s.det_cd AS small_cd, m.det_cd AS middle_cd FROM codes s JOIN codes m ON s.ref_2 = m.det_cd JOIN codes g ON s.ref_1 = g.det_cd
      WHERE s.main_cd = 'B0008' AND s.use_yn = 'Y' AND m.main_cd = 'B0007' AND m.use_yn = 'Y'
        AND g.main_cd = 'B0006' AND g.use_yn = 'Y' AND g.ref_9 = 'Y' AND m.ref_1 = g.det_cd),
q AS (SELECT b.rid, strftime(b.log_date + INTERVAL 9 HOUR, '%Y-%m-%d') AS local_day, h.middle_cd,
             b.body->>'$.categoryId' AS category_id, b.resultshops
      FROM b JOIN h ON h.small_cd = b.body->>'$.subRegionId4User'),
e AS (SELECT rid, unnest(resultshops) AS element FROM q),
j AS (SELECT *, CASE WHEN json_valid(element) THEN element END AS valid FROM e),
o AS (SELECT rid, CASE WHEN json_type(valid) = 'OBJECT' THEN valid END ->> '$.shopNumber' AS sn FROM j),
a AS (SELECT s.shop_no, s.rgn2_cd, c.det_cd AS ct FROM shops s JOIN codes c ON s.ct_cd = c.det_cd
      WHERE s.use_yn = 'Y' AND s.block_yn = 'N' AND c.main_cd = 'B0013' AND c.use_yn = 'Y'),
p AS (SELECT a.shop_no, q.local_day, q.rid,
             EXISTS (SELECT 1 FROM o WHERE o.rid = q.rid AND o.sn = a.shop_no) AS shown
      FROM a JOIN q ON q.category_id = a.ct AND q.middle_cd = a.rgn2_cd)
SELECT shop_no, local_day, count(*) AS candidates, count(*) FILTER (WHERE shown) AS shown,
       count(*) FILTER (WHERE shown) / count(*)::DOUBLE AS rate
FROM p GROUP BY ALL
