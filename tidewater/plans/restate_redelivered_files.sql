-- restate_redelivered_files: one row per event id among the newest delivery of every hourly file
WITH delivered AS (
    SELECT file, 1 AS delivery, line_no, line FROM archive_lines
    UNION ALL SELECT file, delivery, line_no, line FROM archive_redeliveries
),
ok AS (
    SELECT * FROM (SELECT * FROM delivered QUALIFY delivery = max(delivery) OVER (PARTITION BY file))
    WHERE CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END
),
kept AS (
    SELECT file, line_no, json_extract_string(line, '$.id') AS event_id,
           json_extract_string(line, '$.type') AS type, json_extract_string(line, '$.created_at') AS created_at,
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
)
SELECT event_id, file, CAST(time AS DATE) AS day, time, type, actor_id, actor_login, repo_id, repo_name
FROM timed WHERE event_id IS NOT NULL AND time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY file, line_no) = 1
