-- Main-service production rows per partition day and raw type over 2025-06-08..2025-06-22.
SELECT log_dt,
       CASE logtype WHEN 'BaeminListingLog' THEN '배민리스팅' WHEN 'BaeminRankShopListingLog' THEN '맛집랭킹'
                    WHEN 'BaeminSearchLog' THEN '배민검색' WHEN 'BaeminFranchiseListingLog' THEN '프랜차이즈'
                    ELSE logtype END AS label,
       count(logtype) AS cnt
FROM request_log
WHERE env = 'RELEASE' AND servicetype = 'BAEMIN' AND log_dt BETWEEN '2025-06-08' AND '2025-06-22'
GROUP BY log_dt, logtype ORDER BY log_dt, cnt DESC
