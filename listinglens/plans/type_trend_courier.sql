-- Courier production rows per partition day and raw type over 2025-06-08..2025-06-22, without inquiries.
SELECT log_dt,
       CASE logtype WHEN 'RidersListingLog' THEN '배라리스팅' WHEN 'RidersSearchLog' THEN '배라검색' ELSE logtype END AS label,
       count(*) AS cnt
FROM request_log
WHERE env = 'RELEASE' AND servicetype = 'RIDERS' AND logtype != 'RidersShopInquiryLog'
  AND log_dt BETWEEN '2025-06-08' AND '2025-06-22'
GROUP BY log_dt, logtype ORDER BY log_dt, cnt DESC
