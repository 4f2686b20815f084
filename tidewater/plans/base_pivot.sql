-- base_pivot: per-type counts of events with an actor id per day, user and repo; null when none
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
       CAST(NULLIF(count_if(type = 'ForkEvent' AND actor_id IS NOT NULL), 0) AS BIGINT) AS ForkEvent,
       CAST(NULLIF(count_if(type = 'PullRequestEvent' AND actor_id IS NOT NULL), 0) AS BIGINT) AS PullRequestEvent,
       CAST(NULLIF(count_if(type = 'IssuesEvent' AND actor_id IS NOT NULL), 0) AS BIGINT) AS IssuesEvent
FROM kept
GROUP BY 1, 2, 3, 4, 5
