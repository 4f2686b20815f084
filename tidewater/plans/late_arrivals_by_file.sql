-- late_arrivals_by_file: rows, late rows and largest delay per hourly file
WITH ev AS (
    SELECT id AS event_id, type, created_at, CASE WHEN regexp_matches(created_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|\+00:00)$') THEN try_strptime(substr(created_at, 1, 19), '%Y-%m-%dT%H:%M:%S') END AS time,
           actor.id AS actor_id, actor.login AS actor_login, actor.display_login AS display_login,
           repo.id AS repo_id, repo.name AS repo_name, archive_file,
           (type = 'ForkEvent' OR (type IN ('PullRequestEvent', 'IssuesEvent') AND payload.action = 'opened')) IS TRUE AS kept
    FROM activity_events
),
d AS (SELECT *, CAST(regexp_extract(archive_file, '^([0-9]{4}-[0-9]{2}-[0-9]{2})/', 1) AS DATE) + to_hours(CAST(regexp_extract(archive_file, '-([0-9]{1,2})\.json\.gz$', 1) AS INTEGER)) AS file_hour FROM ev)
SELECT archive_file, CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if(time < file_hour) AS BIGINT) AS late_rows,
       CAST(COALESCE(max(CASE WHEN time < file_hour
                              THEN date_diff('hour', date_trunc('hour', time), file_hour) END), 0) AS BIGINT)
         AS max_delay_hours
FROM d
GROUP BY 1
