-- Inactive or blocked shops shown in production results.
WITH e AS (SELECT log_date, unnest(resultshops) AS element FROM request_log WHERE env = 'RELEASE'),
j AS (SELECT *, CASE WHEN json_valid(element) AND NOT regexp_full_match(element, '[0-9]+') THEN element END AS valid FROM e),
o AS (SELECT *, CASE WHEN json_type(valid) = 'OBJECT' THEN valid END AS obj FROM j),
s AS (SELECT log_date, CASE WHEN regexp_full_match(element, '[0-9]+') THEN element ELSE obj->>'$.shopNumber' END AS shop_id FROM o)
SELECT h.shop_no, h.use_yn, h.block_yn, count(*) AS appearances, max(s.log_date + INTERVAL 9 HOUR) AS last_seen
FROM shops h JOIN s ON s.shop_id = h.shop_no
WHERE h.use_yn IS DISTINCT FROM 'Y' OR h.block_yn IS DISTINCT FROM 'N'
GROUP BY ALL
