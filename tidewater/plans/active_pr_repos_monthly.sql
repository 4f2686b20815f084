-- active_pr_repos_monthly: distinct repository ids with an opened PR per text month
WITH kept AS (
    SELECT id AS event_id, type, created_at,
           CASE WHEN regexp_matches(created_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|\+00:00)$')
              THEN try_strptime(substr(created_at, 1, 19), '%Y-%m-%dT%H:%M:%S') END AS time,
           actor.id AS actor_id, actor.login AS actor_login, actor.display_login AS display_login,
           repo.id AS repo_id, repo.name AS repo_name, archive_file
    FROM activity_events
    WHERE type = 'ForkEvent' OR (type IN ('PullRequestEvent', 'IssuesEvent') AND payload.action = 'opened')
)
SELECT substr(created_at, 1, 7) AS month,
       CAST(count(DISTINCT repo_id) + max(CASE WHEN repo_id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS active_repos_count
FROM kept
WHERE created_at IS NOT NULL AND type = 'PullRequestEvent'
GROUP BY 1
