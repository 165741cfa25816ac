-- Production requests per usage label on local partition day 2025-06-22.
SELECT CASE logtype
         WHEN 'BaeminListingLog' THEN 'Baemin Listing'
         WHEN 'BaeminRankShopListingLog' THEN 'Baemin Listing'
         WHEN 'BaeminFranchiseListingLog' THEN 'Baemin Listing'
         WHEN 'BaeminSearchLog' THEN 'Baemin Search'
         WHEN 'RidersListingLog' THEN 'Riders Listing'
         WHEN 'RidersSearchLog' THEN 'Riders Search'
         WHEN 'BaeminCurationLog' THEN 'Baemin Curation'
         ELSE logtype END AS label,
       count(*) AS cnt
FROM request_log
WHERE log_dt = '2025-06-22' AND log_hour BETWEEN 0 AND 23 AND env = 'RELEASE'
  AND logtype != 'RidersShopInquiryLog'
GROUP BY 1 ORDER BY 1
