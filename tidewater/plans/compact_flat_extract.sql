-- compact_flat_extract: kept events per UTC event day, each day's rows in one file
WITH ok AS (
    SELECT line FROM archive_lines
    WHERE CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END
),
kept AS (
    SELECT json_extract_string(line, '$.created_at') AS created_at FROM ok
    WHERE json_extract_string(line, '$.type') = 'ForkEvent'
       OR (json_extract_string(line, '$.type') IN ('PullRequestEvent', 'IssuesEvent')
           AND json_extract_string(line, '$.payload.action') = 'opened')
)
SELECT CAST(CASE WHEN regexp_matches(created_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|\+00:00)$')
                   THEN try_strptime(substr(created_at, 1, 19), '%Y-%m-%dT%H:%M:%S') END AS DATE) AS day,
       count(*) AS row_count, CAST(1 AS BIGINT) AS data_files
FROM kept GROUP BY 1
