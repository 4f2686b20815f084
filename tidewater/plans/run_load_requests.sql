-- run_load_requests: files and kept events that each load request covers
WITH requests AS (
    SELECT request_id, period,
           COALESCE(regexp_full_match(period, '[0-9]{4}-[0-9]{2}(-[0-9]{2})?')
                    AND TRY_CAST(substr(period, 1, 4) AS INTEGER) BETWEEN 2010 AND 2024
                    AND try_strptime(CASE WHEN length(period) = 7 THEN period || '-01' ELSE period END,
                                     '%Y-%m-%d') IS NOT NULL, false) AS is_valid
    FROM load_requests
), days AS (
    SELECT strftime(day, '%Y-%m-%d') AS day
    FROM (SELECT unnest(generate_series(DATE '2010-01-01', DATE '2024-12-31', INTERVAL 1 DAY)) AS day)
), covered AS (
    SELECT day, day || '/' || day || '-' || hour || '.json.gz' AS path
    FROM days, range(24) AS hours(hour)
), delivered AS (
    SELECT archive_file AS path, count(*) AS kept
    FROM activity_events
    WHERE type = 'ForkEvent' OR (type IN ('PullRequestEvent', 'IssuesEvent') AND payload.action = 'opened')
    GROUP BY 1
), per_day AS (
    SELECT day, count(*) AS files, count(f.path) AS fetched, coalesce(sum(kept), 0) AS kept
    FROM covered c
    LEFT JOIN (SELECT DISTINCT path FROM fetch_log WHERE http_status = 200) f ON f.path = c.path
    LEFT JOIN delivered d ON d.path = c.path
    GROUP BY 1
), periods AS (
    SELECT period, sum(files) AS files, sum(fetched) AS fetched, sum(kept) AS kept
    FROM (SELECT DISTINCT period FROM requests WHERE is_valid) JOIN per_day ON starts_with(day, period)
    GROUP BY 1
)
SELECT request_id, is_valid, CAST(coalesce(files, 0) AS BIGINT) AS expected_files,
       CAST(coalesce(fetched, 0) AS BIGINT) AS fetched_files, CAST(coalesce(kept, 0) AS BIGINT) AS kept_events
FROM requests LEFT JOIN periods USING (period)
