-- fact_dedup: one fact per user, repo and second, lowest type name
WITH ev AS (
    SELECT id AS event_id, type, created_at, CASE WHEN regexp_matches(created_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|\+00:00)$') THEN try_strptime(substr(created_at, 1, 19), '%Y-%m-%dT%H:%M:%S') END AS time,
           actor.id AS actor_id, actor.login AS actor_login, actor.display_login AS display_login,
           repo.id AS repo_id, repo.name AS repo_name, archive_file,
           (type = 'ForkEvent' OR (type IN ('PullRequestEvent', 'IssuesEvent') AND payload.action = 'opened')) IS TRUE AS kept
    FROM activity_events
)
SELECT time, actor_id, actor_login, repo_id, repo_name, min(type) AS event
FROM ev
WHERE kept AND time IS NOT NULL AND actor_id IS NOT NULL AND actor_login IS NOT NULL
  AND repo_id IS NOT NULL AND repo_name IS NOT NULL
GROUP BY 1, 2, 3, 4, 5
