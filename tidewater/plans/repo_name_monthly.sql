-- repo_name_monthly: opened PRs, issues and fork events per text month and repo name
WITH kept AS (
    SELECT id AS event_id, type, created_at,
           CASE WHEN regexp_matches(created_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|\+00:00)$')
              THEN try_strptime(substr(created_at, 1, 19), '%Y-%m-%dT%H:%M:%S') END AS time,
           actor.id AS actor_id, actor.login AS actor_login, actor.display_login AS display_login,
           repo.id AS repo_id, repo.name AS repo_name, archive_file
    FROM activity_events
    WHERE type = 'ForkEvent' OR (type IN ('PullRequestEvent', 'IssuesEvent') AND payload.action = 'opened')
)
SELECT substr(created_at, 1, 7) AS month, repo_name,
       CAST(count_if(type = 'PullRequestEvent') AS BIGINT) AS SUM_PullRequestEvent,
       CAST(count_if(type = 'IssuesEvent') AS BIGINT) AS SUM_IssuesEvent,
       CAST(count_if(type = 'ForkEvent') AS BIGINT) AS SUM_ForkEvent
FROM kept
GROUP BY 1, 2
