-- Share of production listing requests with no shops, per day, service and type.
SELECT log_dt, servicetype, logtype, count(*) AS requests,
       count(*) FILTER (WHERE resultshops IS NULL OR len(resultshops) = 0) AS empty,
       (count(*) FILTER (WHERE resultshops IS NULL OR len(resultshops) = 0)) / count(*)::DOUBLE AS rate
FROM request_log WHERE env = 'RELEASE' AND regexp_matches(logtype, '.ListingLog$')
GROUP BY ALL
