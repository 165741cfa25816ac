-- Displayed production JSON results per ad kind, local day and type, with distinct shops.
WITH r AS (SELECT row_number() OVER () AS rid, * FROM request_log WHERE env = 'RELEASE'),
e AS (SELECT rid, log_dt, log_date, logtype, request, CAST(generate_subscripts(resultshops, 1) AS INTEGER) AS position,
             unnest(resultshops) AS element FROM r),
j AS (SELECT *, CASE WHEN json_valid(element) AND NOT regexp_full_match(element, '[0-9]+') THEN element END AS valid FROM e),
o AS (SELECT *, CASE WHEN json_type(valid) = 'OBJECT' THEN valid END AS obj FROM j),
s AS (SELECT *, CASE WHEN regexp_full_match(element, '[0-9]+') THEN element ELSE obj->>'$.shopNumber' END AS shop_id,
             strftime(log_date + INTERVAL 9 HOUR, '%Y-%m-%d') AS local_day FROM o)
SELECT local_day, logtype, obj->>'$.shopAd.adKind' AS ad_kind, count(*) AS elements,
       count(DISTINCT obj->>'$.shopNumber') AS shops
FROM s WHERE element IS NOT NULL AND NOT regexp_full_match(element, '[0-9]+') GROUP BY ALL
