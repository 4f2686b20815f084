-- open_backlog_daily: the latest state of every item at the end of every day, counted by repository
WITH states AS (
    SELECT repo.id AS repo_id, type, payload.number AS number, payload.action = 'closed' AS closed,
           CASE WHEN regexp_matches(created_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|\+00:00)$') THEN try_strptime(substr(created_at, 1, 19), '%Y-%m-%dT%H:%M:%S') END AS time
    FROM activity_events
    WHERE type IN ('PullRequestEvent', 'IssuesEvent') AND payload.action IN ('opened', 'reopened', 'closed')
      AND repo.id IS NOT NULL AND payload.number IS NOT NULL
),
days AS (
    SELECT CAST(unnest(generate_series(DATE '2024-02-05', DATE '2024-03-24', INTERVAL 1 DAY)) AS DATE) AS day
),
latest AS (
    SELECT day, repo_id, type, number, arg_max(closed, struct_pack(t := time, c := closed)) AS closed
    FROM states JOIN days ON CAST(time AS DATE) <= day
    GROUP BY 1, 2, 3, 4
)
SELECT day, repo_id, count_if(type = 'PullRequestEvent' AND NOT closed)::BIGINT AS open_pull_requests,
       count_if(type = 'IssuesEvent' AND NOT closed)::BIGINT AS open_issues
FROM latest GROUP BY 1, 2
