-- Log rows written more than once, with their number of copies.
SELECT *, count(*) AS copies FROM request_log GROUP BY ALL HAVING count(*) >= 2
