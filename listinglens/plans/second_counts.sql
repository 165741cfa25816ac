-- Production rows per partition day, service, type and UTC second.
SELECT log_dt, servicetype, logtype, CAST(date_trunc('second', log_date) AS TIMESTAMP) AS second, count(*) AS cnt
FROM request_log WHERE env = 'RELEASE'
GROUP BY ALL
