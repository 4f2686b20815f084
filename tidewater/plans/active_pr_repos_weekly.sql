-- active_pr_repos_weekly: distinct loadable repo members with an opened PR per Monday week
WITH kept AS (
    SELECT id AS event_id, type, created_at,
           CASE WHEN regexp_matches(created_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|\+00:00)$')
              THEN try_strptime(substr(created_at, 1, 19), '%Y-%m-%dT%H:%M:%S') END AS time,
           actor.id AS actor_id, actor.login AS actor_login, actor.display_login AS display_login,
           repo.id AS repo_id, repo.name AS repo_name, archive_file
    FROM activity_events
    WHERE type = 'ForkEvent' OR (type IN ('PullRequestEvent', 'IssuesEvent') AND payload.action = 'opened')
),
star AS (
    SELECT * FROM kept
    WHERE time IS NOT NULL AND actor_id IS NOT NULL AND actor_login IS NOT NULL
      AND repo_id IS NOT NULL AND repo_name IS NOT NULL
)
SELECT CAST(date_trunc('week', time) AS DATE) AS week,
       CAST(count(DISTINCT (repo_id, repo_name)) AS BIGINT) AS active_repos
FROM star
WHERE type = 'PullRequestEvent'
GROUP BY 1
