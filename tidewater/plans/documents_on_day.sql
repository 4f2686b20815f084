-- documents_on_day: one day's documents by creation text
WITH kept AS (
    SELECT id AS event_id, type, created_at,
           CASE WHEN regexp_matches(created_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|\+00:00)$')
              THEN try_strptime(substr(created_at, 1, 19), '%Y-%m-%dT%H:%M:%S') END AS time,
           actor.id AS actor_id, actor.login AS actor_login, actor.display_login AS display_login,
           repo.id AS repo_id, repo.name AS repo_name, archive_file
    FROM activity_events
    WHERE type = 'ForkEvent' OR (type IN ('PullRequestEvent', 'IssuesEvent') AND payload.action = 'opened')
)
SELECT created_at, CAST(actor_id AS VARCHAR) AS actor_id, actor_login,
       CAST(repo_id AS VARCHAR) AS repo_id, repo_name, substr(created_at, 1, 10) AS daySubstring
FROM kept
WHERE starts_with(created_at, '2024-02-29')
ORDER BY created_at
