-- Ten busiest production seconds of every partition day.
SELECT log_dt, CAST(rank AS INTEGER) AS rank, second, cnt FROM (
  SELECT log_dt, second, cnt, row_number() OVER (PARTITION BY log_dt ORDER BY cnt DESC, second) AS rank
  FROM (SELECT log_dt, date_trunc('second', log_date) AS second, count(*) AS cnt
        FROM request_log WHERE env = 'RELEASE' AND log_date IS NOT NULL GROUP BY ALL)
) WHERE rank <= 10
