-- marked_extract: kept rows with 1-or-null type markers
WITH kept AS (
    SELECT id AS event_id, type, created_at, CASE WHEN regexp_matches(created_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|\+00:00)$') THEN try_strptime(substr(created_at, 1, 19), '%Y-%m-%dT%H:%M:%S') END AS time,
           actor.id AS actor_id, actor.login AS actor_login, actor.display_login AS display_login,
           repo.id AS repo_id, repo.name AS repo_name, archive_file
    FROM activity_events
    WHERE type = 'ForkEvent' OR (type IN ('PullRequestEvent', 'IssuesEvent') AND payload.action = 'opened')
)
SELECT CAST(time AS DATE) AS day, actor_id, actor_login, repo_id, repo_name,
       CASE WHEN type = 'PullRequestEvent' THEN 1 END AS pull_request,
       CASE WHEN type = 'IssuesEvent' THEN 1 END AS issue_request,
       CASE WHEN type = 'ForkEvent' THEN 1 END AS fork_request
FROM kept
