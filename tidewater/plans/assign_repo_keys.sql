-- assign_repo_keys: new repo members keyed after the largest stored id, in key order
WITH ev AS (
    SELECT id AS event_id, type, created_at, CASE WHEN regexp_matches(created_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|\+00:00)$') THEN try_strptime(substr(created_at, 1, 19), '%Y-%m-%dT%H:%M:%S') END AS time,
           actor.id AS actor_id, actor.login AS actor_login, actor.display_login AS display_login,
           repo.id AS repo_id, repo.name AS repo_name, archive_file,
           (type = 'ForkEvent' OR (type IN ('PullRequestEvent', 'IssuesEvent') AND payload.action = 'opened')) IS TRUE AS kept
    FROM activity_events
),
new AS (
    SELECT DISTINCT repo_id, repo_name
    FROM ev
    WHERE kept AND repo_id IS NOT NULL AND repo_name IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM repo_dim_prior p WHERE p.repo_id = ev.repo_id AND p.repo_name = ev.repo_name)
)
SELECT repo_id, repo_name,
       CAST((SELECT max(id) FROM repo_dim_prior)
            + row_number() OVER (ORDER BY repo_id, repo_name COLLATE "binary") AS BIGINT) AS id
FROM new
