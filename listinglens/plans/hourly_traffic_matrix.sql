-- Production rows per local day and hour of the request instant, service and type.
SELECT strftime(log_date + INTERVAL 9 HOUR, '%Y-%m-%d') AS local_day,
       CAST(hour(log_date + INTERVAL 9 HOUR) AS INTEGER) AS local_hour,
       servicetype, logtype, count(*) AS cnt
FROM request_log WHERE env = 'RELEASE' GROUP BY ALL
