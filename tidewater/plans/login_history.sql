-- login_history: every login of every account with first and last time seen
WITH ev AS (
    SELECT id AS event_id, type, created_at, CASE WHEN regexp_matches(created_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|\+00:00)$') THEN try_strptime(substr(created_at, 1, 19), '%Y-%m-%dT%H:%M:%S') END AS time,
           actor.id AS actor_id, actor.login AS actor_login, actor.display_login AS display_login,
           repo.id AS repo_id, repo.name AS repo_name, archive_file,
           (type = 'ForkEvent' OR (type IN ('PullRequestEvent', 'IssuesEvent') AND payload.action = 'opened')) IS TRUE AS kept
    FROM activity_events
),
members AS (
    SELECT actor_id, actor_login, min(time) AS first_seen, max(time) AS last_seen,
           CAST(count(DISTINCT event_id) AS BIGINT) AS events
    FROM ev
    WHERE actor_id IS NOT NULL AND actor_login IS NOT NULL AND time IS NOT NULL
    GROUP BY 1, 2
)
SELECT *, CAST(count(*) OVER (PARTITION BY actor_id) AS BIGINT) AS logins_of_account FROM members
