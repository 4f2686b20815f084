-- warehouse_from_files: one fact per user, repo and second, with its load date and the repo's first one
WITH ok AS (
    SELECT file, line FROM archive_lines
    WHERE CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END
),
kept AS (
    SELECT CAST(substr(file, 1, 10) AS DATE) AS load_date,
           json_extract_string(line, '$.type') AS type,
           json_extract_string(line, '$.created_at') AS created_at,
           CAST(json_extract(line, '$.actor.id') AS BIGINT) AS actor_id,
           json_extract_string(line, '$.actor.login') AS actor_login,
           CAST(json_extract(line, '$.repo.id') AS BIGINT) AS repo_id,
           json_extract_string(line, '$.repo.name') AS repo_name
    FROM ok
    WHERE json_extract_string(line, '$.type') = 'ForkEvent'
       OR (json_extract_string(line, '$.type') IN ('PullRequestEvent', 'IssuesEvent')
           AND json_extract_string(line, '$.payload.action') = 'opened')
),
timed AS (
    SELECT *, CASE WHEN regexp_matches(created_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|\+00:00)$')
                   THEN try_strptime(substr(created_at, 1, 19), '%Y-%m-%dT%H:%M:%S') END AS time
    FROM kept
),
repos AS (
    SELECT repo_id, repo_name, min(load_date) AS repo_since FROM kept GROUP BY 1, 2
)
SELECT time, actor_id, actor_login, repo_id, repo_name, min_by(type, (load_date, type)) AS event,
       min(load_date) AS loaded_on, any_value(repo_since) AS repo_since
FROM timed JOIN repos USING (repo_id, repo_name)
WHERE time IS NOT NULL AND actor_id IS NOT NULL AND actor_login IS NOT NULL
GROUP BY 1, 2, 3, 4, 5
