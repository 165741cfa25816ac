-- One row per displayed position with the parsed shop id and ad kind.
WITH e AS (
  SELECT log_dt, log_date, env, logtype, CAST(generate_subscripts(resultshops, 1) AS INTEGER) AS position,
         unnest(resultshops) AS element
  FROM request_log
), j AS (SELECT *, CASE WHEN json_valid(element) AND NOT regexp_full_match(element, '[0-9]+') THEN element END AS valid FROM e),
o AS (SELECT *, CASE WHEN json_type(valid) = 'OBJECT' THEN valid END AS obj FROM j)
SELECT log_dt, log_date, env, logtype, position, element,
       CASE WHEN regexp_full_match(element, '[0-9]+') THEN element ELSE obj->>'$.shopNumber' END AS shop_id,
       regexp_full_match(element, '[0-9]+') AS legacy,
       obj->>'$.shopAd.adKind' AS ad_kind
FROM o
