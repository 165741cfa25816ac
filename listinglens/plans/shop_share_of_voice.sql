-- Each shop's share of listing impressions in its district and category on a local day.
WITH r AS (SELECT row_number() OVER () AS rid, * FROM request_log WHERE env = 'RELEASE'),
e AS (SELECT rid, log_dt, log_date, logtype, request, CAST(generate_subscripts(resultshops, 1) AS INTEGER) AS position,
             unnest(resultshops) AS element FROM r),
j AS (SELECT *, CASE WHEN json_valid(element) AND NOT regexp_full_match(element, '[0-9]+') THEN element END AS valid FROM e),
o AS (SELECT *, CASE WHEN json_type(valid) = 'OBJECT' THEN valid END AS obj FROM j),
s AS (SELECT *, CASE WHEN regexp_full_match(element, '[0-9]+') THEN element ELSE obj->>'$.shopNumber' END AS shop_id,
             strftime(log_date + INTERVAL 9 HOUR, '%Y-%m-%d') AS local_day FROM o),
v AS (SELECT *, CASE WHEN json_valid(request) THEN request END AS rv FROM s WHERE regexp_matches(logtype, '.ListingLog$')),
b AS (SELECT *, CASE WHEN json_type(rv) = 'OBJECT' THEN rv END AS body FROM v),
d AS (SELECT b.local_day, c.ref_2 AS middle_cd, b.body->>'$.categoryId' AS category_id, b.shop_id
      FROM b JOIN codes c ON c.main_cd = 'B0008' AND c.det_cd = b.body->>'$.subRegionId4User'
      WHERE b.body->>'$.categoryId' IS NOT NULL AND b.shop_id IS NOT NULL)
SELECT local_day, middle_cd, category_id, shop_id, count(*) AS impressions,
       count(*) / sum(count(*)) OVER (PARTITION BY local_day, middle_cd, category_id) AS share
FROM d GROUP BY local_day, middle_cd, category_id, shop_id
