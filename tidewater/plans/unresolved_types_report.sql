-- unresolved_types_report: event types missing from the type dictionary with their rows
WITH ev AS (
    SELECT id AS event_id, type, created_at, CASE WHEN regexp_matches(created_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|\+00:00)$') THEN try_strptime(substr(created_at, 1, 19), '%Y-%m-%dT%H:%M:%S') END AS time,
           actor.id AS actor_id, actor.login AS actor_login, actor.display_login AS display_login,
           repo.id AS repo_id, repo.name AS repo_name, archive_file,
           (type = 'ForkEvent' OR (type IN ('PullRequestEvent', 'IssuesEvent') AND payload.action = 'opened')) IS TRUE AS kept
    FROM activity_events
)
SELECT type, CAST(count(*) AS BIGINT) AS rows, CAST(count_if(kept) AS BIGINT) AS kept_rows
FROM ev
WHERE type IS NOT NULL AND type NOT IN (SELECT name FROM event_kinds WHERE name IS NOT NULL)
GROUP BY 1
