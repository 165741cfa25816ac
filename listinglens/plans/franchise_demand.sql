-- Daily production franchise listing requests per franchise number, and how many returned nothing.
WITH v AS (SELECT *, CASE WHEN json_valid(request) THEN request END AS valid FROM request_log
           WHERE env = 'RELEASE' AND logtype = 'BaeminFranchiseListingLog'),
b AS (SELECT *, CASE WHEN json_type(valid) = 'OBJECT' THEN valid END AS body FROM v)
SELECT log_dt, body->>'$.franchiseNumber' AS franchise_no, count(*) AS requests,
       count(*) FILTER (WHERE resultshops IS NULL OR len(resultshops) = 0) AS empty
FROM b GROUP BY ALL
