-- parse_archive_lines: decodable raw lines as flat events
SELECT file, line_no,
       json_extract_string(line, '$.id') AS id,
       json_extract_string(line, '$.type') AS type,
       json_extract_string(line, '$.created_at') AS created_at,
       CAST(json_extract(line, '$.actor.id') AS BIGINT) AS actor_id,
       json_extract_string(line, '$.actor.login') AS actor_login,
       json_extract_string(line, '$.actor.display_login') AS display_login,
       CAST(json_extract(line, '$.repo.id') AS BIGINT) AS repo_id,
       json_extract_string(line, '$.repo.name') AS repo_name,
       json_extract_string(line, '$.payload.action') AS action
FROM archive_lines
WHERE CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END
