-- Shown shop ids that exist in no shop record, with appearances, requests and first and last local time.
WITH r AS (SELECT row_number() OVER () AS rid, * FROM request_log),
e AS (SELECT rid, log_date, unnest(resultshops) AS element FROM r),
j AS (SELECT *, CASE WHEN json_valid(element) AND NOT regexp_full_match(element, '[0-9]+') THEN element END AS valid FROM e),
o AS (SELECT *, CASE WHEN json_type(valid) = 'OBJECT' THEN valid END AS obj FROM j),
s AS (SELECT rid, log_date, CASE WHEN regexp_full_match(element, '[0-9]+') THEN element ELSE obj->>'$.shopNumber' END AS shop_id FROM o)
SELECT shop_id, count(*) AS appearances, count(DISTINCT rid) AS requests,
       min(log_date + INTERVAL 9 HOUR) AS first_seen, max(log_date + INTERVAL 9 HOUR) AS last_seen
FROM s WHERE shop_id IS NOT NULL AND shop_id NOT IN (SELECT shop_no FROM shops WHERE shop_no IS NOT NULL)
GROUP BY shop_id
