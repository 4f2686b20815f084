-- top_logins_per_month: top twenty logins by opened PRs within each text month
WITH kept AS (
    SELECT id AS event_id, type, created_at,
           CASE WHEN regexp_matches(created_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|\+00:00)$')
              THEN try_strptime(substr(created_at, 1, 19), '%Y-%m-%dT%H:%M:%S') END AS time,
           actor.id AS actor_id, actor.login AS actor_login, actor.display_login AS display_login,
           repo.id AS repo_id, repo.name AS repo_name, archive_file
    FROM activity_events
    WHERE type = 'ForkEvent' OR (type IN ('PullRequestEvent', 'IssuesEvent') AND payload.action = 'opened')
),
counts AS (
    SELECT substr(created_at, 1, 7) AS month, actor_login, count(*) AS n
    FROM kept
    WHERE created_at IS NOT NULL AND type = 'PullRequestEvent'
    GROUP BY 1, 2
),
ranked AS (
    SELECT month, actor_login, CAST(n AS BIGINT) AS sum_pull_request,
           CAST(row_number() OVER (PARTITION BY month ORDER BY n DESC, actor_login ASC NULLS LAST) AS INTEGER) AS rn
    FROM counts
)
SELECT * FROM ranked WHERE rn <= 20
