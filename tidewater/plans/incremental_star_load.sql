-- incremental_star_load: one fact per user, repo and second from decodable archive lines
WITH ok AS (
    SELECT file, line_no, line FROM archive_lines
    WHERE CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END
),
ev AS (
    SELECT file, json_extract_string(line, '$.id') AS id, json_extract_string(line, '$.type') AS type,
           json_extract_string(line, '$.created_at') AS created_at,
           CAST(json_extract(line, '$.actor.id') AS BIGINT) AS actor_id,
           json_extract_string(line, '$.actor.login') AS actor_login,
           CAST(json_extract(line, '$.repo.id') AS BIGINT) AS repo_id,
           json_extract_string(line, '$.repo.name') AS repo_name,
           json_extract_string(line, '$.payload.action') AS action
    FROM ok
),
timed AS (
    SELECT *, CASE WHEN regexp_matches(created_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|\+00:00)$') THEN try_strptime(substr(created_at, 1, 19), '%Y-%m-%dT%H:%M:%S') END AS time,
           (type = 'ForkEvent' OR (type IN ('PullRequestEvent', 'IssuesEvent') AND action = 'opened')) IS TRUE AS kept
    FROM ev
)
SELECT time, actor_id, actor_login, repo_id, repo_name, min(type) AS event
FROM timed
WHERE kept AND time IS NOT NULL AND actor_id IS NOT NULL AND actor_login IS NOT NULL
  AND repo_id IS NOT NULL AND repo_name IS NOT NULL
GROUP BY 1, 2, 3, 4, 5
