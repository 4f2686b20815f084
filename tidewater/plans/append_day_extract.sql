-- append_day_extract: one archive day's kept rows twice, by UTC event day
WITH kept AS (
    SELECT id AS event_id, type, created_at, CASE WHEN regexp_matches(created_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|\+00:00)$') THEN try_strptime(substr(created_at, 1, 19), '%Y-%m-%dT%H:%M:%S') END AS time,
           actor.id AS actor_id, actor.login AS actor_login, actor.display_login AS display_login,
           repo.id AS repo_id, repo.name AS repo_name, archive_file
    FROM activity_events
    WHERE type = 'ForkEvent' OR (type IN ('PullRequestEvent', 'IssuesEvent') AND payload.action = 'opened')
),
day_rows AS (
    SELECT CAST(time AS DATE) AS day, created_at, actor_id, actor_login, repo_id, repo_name, type
    FROM kept WHERE starts_with(archive_file, '2024-02-29/')
)
SELECT * FROM day_rows
UNION ALL
SELECT * FROM day_rows
