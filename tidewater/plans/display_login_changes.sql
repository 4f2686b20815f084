-- display_login_changes: member days whose display login changed since the previous active day
WITH ev AS (
    SELECT id AS event_id, type, created_at, CASE WHEN regexp_matches(created_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|\+00:00)$') THEN try_strptime(substr(created_at, 1, 19), '%Y-%m-%dT%H:%M:%S') END AS time,
           actor.id AS actor_id, actor.login AS actor_login, actor.display_login AS display_login,
           repo.id AS repo_id, repo.name AS repo_name, archive_file,
           (type = 'ForkEvent' OR (type IN ('PullRequestEvent', 'IssuesEvent') AND payload.action = 'opened')) IS TRUE AS kept
    FROM activity_events
),
daily AS (
    SELECT actor_id, actor_login, CAST(time AS DATE) AS day,
           max(struct_pack(c := created_at, d := COALESCE(display_login, ''),
                      n := display_login IS NOT NULL, v := display_login)).v AS display_login
    FROM ev
    WHERE kept AND actor_id IS NOT NULL AND actor_login IS NOT NULL AND time IS NOT NULL
    GROUP BY 1, 2, 3
),
seq AS (
    SELECT *, lag(display_login) OVER w AS previous_display, row_number() OVER w AS rn
    FROM daily
    WINDOW w AS (PARTITION BY actor_id, actor_login ORDER BY day)
)
SELECT actor_id, actor_login, day, previous_display, display_login
FROM seq
WHERE rn > 1 AND display_login IS DISTINCT FROM previous_display
