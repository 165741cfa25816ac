-- Per local day and shop: production appearances whose element says blocked, not open or closed that day.
WITH e AS (SELECT log_date, unnest(resultshops) AS element FROM request_log WHERE env = 'RELEASE'),
j AS (SELECT *, CASE WHEN json_valid(element) AND NOT regexp_full_match(element, '[0-9]+') THEN element END AS valid FROM e),
o AS (SELECT *, CASE WHEN json_type(valid) = 'OBJECT' THEN valid END AS obj FROM j),
f AS (
  SELECT strftime(log_date + INTERVAL 9 HOUR, '%Y-%m-%d') AS local_day, obj->>'$.shopNumber' AS shop_id,
         obj->>'$.blocked' = 'true' AS b, obj->>'$.shopOpened' = 'false' AS n,
         substr(obj->>'$.closeDate.startAt', 1, 10) AS cs, substr(obj->>'$.closeDate.finishAt', 1, 10) AS cf
  FROM o WHERE obj IS NOT NULL
)
SELECT local_day, shop_id, count(*) FILTER (WHERE b) AS blocked_cnt, count(*) FILTER (WHERE n) AS not_open_cnt,
       count(*) FILTER (WHERE cs <= local_day AND local_day <= cf) AS closed_day_cnt
FROM f GROUP BY ALL
HAVING count(*) FILTER (WHERE b) + count(*) FILTER (WHERE n) + count(*) FILTER (WHERE cs <= local_day AND local_day <= cf) > 0
