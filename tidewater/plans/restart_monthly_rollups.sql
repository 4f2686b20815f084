-- restart_monthly_rollups: per day and user totals of March, fork-only users left out
WITH kept AS (
    SELECT id AS event_id, type, created_at, CASE WHEN regexp_matches(created_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|\+00:00)$') THEN try_strptime(substr(created_at, 1, 19), '%Y-%m-%dT%H:%M:%S') END AS time,
           actor.id AS actor_id, actor.login AS actor_login, actor.display_login AS display_login,
           repo.id AS repo_id, repo.name AS repo_name, archive_file
    FROM activity_events
    WHERE type = 'ForkEvent' OR (type IN ('PullRequestEvent', 'IssuesEvent') AND payload.action = 'opened')
)
SELECT CAST(time AS DATE) AS day, actor_id, actor_login,
       CAST(count_if(type = 'PullRequestEvent') AS BIGINT) AS pull_request_sum,
       CAST(count_if(type = 'IssuesEvent') AS BIGINT) AS issues_sum
FROM kept
WHERE time >= TIMESTAMP '2024-03-01' AND time < TIMESTAMP '2024-04-01'
  AND type IN ('PullRequestEvent', 'IssuesEvent')
GROUP BY 1, 2, 3
