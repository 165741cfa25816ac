-- Why a shop was in no listing of a day, for every shop and day with listings.
WITH l AS (SELECT row_number() OVER () AS rid, *, strftime(log_date + INTERVAL 9 HOUR, '%Y-%m-%d') AS local_day,
                  CASE WHEN json_valid(request) THEN request END AS rv
           FROM request_log WHERE env = 'RELEASE' AND logtype = 'BaeminListingLog' AND log_date IS NOT NULL),
b AS (SELECT *, CASE WHEN json_type(rv) = 'OBJECT' THEN rv END AS body FROM l),
h AS (SELECT s.det_cd AS small_cd, m.det_cd AS middle_cd FROM codes s JOIN codes m ON s.ref_2 = m.det_cd JOIN codes g ON s.ref_1 = g.det_cd
      WHERE s.main_cd = 'B0008' AND s.use_yn = 'Y' AND m.main_cd = 'B0007' AND m.use_yn = 'Y'
        AND g.main_cd = 'B0006' AND g.use_yn = 'Y' AND g.ref_9 = 'Y' AND m.ref_1 = g.det_cd),
q AS (SELECT local_day, h.middle_cd AS rgn2_cd, body->>'$.categoryId' AS ct_cd, count(*) AS candidates,
             count(*) FILTER (WHERE len(resultshops) > 0) AS with_results
      FROM b JOIN h ON h.small_cd = b.body->>'$.subRegionId4User' GROUP BY ALL),
e AS (SELECT local_day, unnest(resultshops) AS element FROM l),
j AS (SELECT *, CASE WHEN json_valid(element) THEN element END AS valid FROM e),
o AS (SELECT DISTINCT local_day, CASE WHEN regexp_full_match(element, '[0-9]+') THEN element
                                      WHEN json_type(valid) = 'OBJECT' THEN valid ->> '$.shopNumber' END AS shop_no FROM j)
SELECT s.shop_no, d.local_day,
       CASE WHEN s.use_yn IS DISTINCT FROM 'Y' THEN 'inactive' WHEN s.block_yn IS DISTINCT FROM 'N' THEN 'blocked'
            WHEN NOT EXISTS (FROM codes WHERE main_cd = 'B0013' AND use_yn = 'Y' AND det_cd = s.ct_cd) THEN 'category'
            WHEN NOT EXISTS (FROM h WHERE middle_cd = s.rgn2_cd) THEN 'region'
            WHEN coalesce(q.candidates, 0) = 0 THEN 'no_requests' WHEN q.with_results = 0 THEN 'no_results' ELSE 'left_out' END AS reason,
       coalesce(q.candidates, 0) AS candidates, coalesce(q.with_results, 0) AS with_results
FROM shops s CROSS JOIN (SELECT DISTINCT local_day FROM l) d LEFT JOIN q USING (local_day, rgn2_cd, ct_cd)
WHERE NOT EXISTS (FROM o WHERE o.local_day = d.local_day AND o.shop_no = s.shop_no)
