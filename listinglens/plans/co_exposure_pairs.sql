-- Pairs of shops shown together in at least ten production result lists.
WITH r AS (SELECT row_number() OVER () AS rid, * FROM request_log WHERE env = 'RELEASE'),
e AS (SELECT rid, log_dt, log_date, logtype, request, CAST(generate_subscripts(resultshops, 1) AS INTEGER) AS position,
             unnest(resultshops) AS element FROM r),
j AS (SELECT *, CASE WHEN json_valid(element) AND NOT regexp_full_match(element, '[0-9]+') THEN element END AS valid FROM e),
o AS (SELECT *, CASE WHEN json_type(valid) = 'OBJECT' THEN valid END AS obj FROM j),
s AS (SELECT *, CASE WHEN regexp_full_match(element, '[0-9]+') THEN element ELSE obj->>'$.shopNumber' END AS shop_id,
             strftime(log_date + INTERVAL 9 HOUR, '%Y-%m-%d') AS local_day FROM o),
u AS (SELECT DISTINCT rid, shop_id FROM s WHERE shop_id IS NOT NULL),
n AS (SELECT *, TRY_CAST(CASE WHEN regexp_full_match(shop_id, '[0-9]{1,38}') THEN shop_id END AS DECIMAL(38, 0)) AS num FROM u)
SELECT x.shop_id AS shop_a, y.shop_id AS shop_b, count(*) AS together
FROM n x JOIN n y ON x.rid = y.rid AND x.shop_id != y.shop_id
 AND CASE WHEN x.num IS NOT NULL AND y.num IS NOT NULL AND x.num != y.num THEN x.num < y.num ELSE x.shop_id < y.shop_id END
GROUP BY ALL HAVING count(*) >= 10
