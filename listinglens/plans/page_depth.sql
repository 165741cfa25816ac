-- Production requests per integer page offset, per day and type.
WITH v AS (SELECT *, CASE WHEN json_valid(request) THEN request END AS valid FROM request_log WHERE env = 'RELEASE'),
b AS (SELECT *, CASE WHEN json_type(valid) = 'OBJECT' THEN valid END AS body FROM v),
p AS (SELECT log_dt, logtype, CASE WHEN regexp_full_match(body->>'$.page.from', '-?[0-9]+')
                                   THEN TRY_CAST(body->>'$.page.from' AS INTEGER) END AS page_from FROM b)
SELECT log_dt, logtype, page_from, count(*) AS cnt FROM p WHERE page_from IS NOT NULL GROUP BY ALL
