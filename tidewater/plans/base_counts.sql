-- base_counts: zero-filled per-type counts per day, user and repo, with a fork flag
WITH kept AS (
    SELECT id AS event_id, type, created_at,
           CASE WHEN regexp_matches(created_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|\+00:00)$')
              THEN try_strptime(substr(created_at, 1, 19), '%Y-%m-%dT%H:%M:%S') END AS time,
           actor.id AS actor_id, actor.login AS actor_login, actor.display_login AS display_login,
           repo.id AS repo_id, repo.name AS repo_name, archive_file
    FROM activity_events
    WHERE type = 'ForkEvent' OR (type IN ('PullRequestEvent', 'IssuesEvent') AND payload.action = 'opened')
)
SELECT CAST(time AS DATE) AS day, actor_id, actor_login, repo_id, repo_name,
       CAST(count_if(type = 'PullRequestEvent') AS BIGINT) AS sum_pull_request,
       CAST(count_if(type = 'IssuesEvent') AS BIGINT) AS sum_issues,
       CAST(count_if(type = 'ForkEvent') AS BIGINT) AS sum_fork,
       CAST(CASE WHEN count_if(type = 'ForkEvent') >= 1 THEN 1 ELSE 0 END AS INTEGER) AS dist_fork
FROM kept
GROUP BY 1, 2, 3, 4, 5
