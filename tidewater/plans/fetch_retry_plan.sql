-- fetch_retry_plan: attempted hourly files without a successful fetch
SELECT path, CAST(count(*) AS BIGINT) AS attempts, max(fetched_at) AS last_attempt,
       arg_max(http_status, fetched_at) AS last_status
FROM fetch_log
GROUP BY path
HAVING count_if(http_status = 200) = 0
