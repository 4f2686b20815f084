-- resolve_repo_keys: each kept row with its stored repo key or null
WITH ev AS (
    SELECT id AS event_id, type, created_at, CASE WHEN regexp_matches(created_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|\+00:00)$') THEN try_strptime(substr(created_at, 1, 19), '%Y-%m-%dT%H:%M:%S') END AS time,
           actor.id AS actor_id, actor.login AS actor_login, actor.display_login AS display_login,
           repo.id AS repo_id, repo.name AS repo_name, archive_file,
           (type = 'ForkEvent' OR (type IN ('PullRequestEvent', 'IssuesEvent') AND payload.action = 'opened')) IS TRUE AS kept
    FROM activity_events
)
SELECT ev.event_id, ev.repo_id, ev.repo_name, p.id AS repo_key
FROM ev LEFT JOIN repo_dim_prior p ON p.repo_id = ev.repo_id AND p.repo_name = ev.repo_name
WHERE ev.kept
