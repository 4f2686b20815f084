-- daily_quality_report: volume, repeats, nulls, bad times and late rows per archive day
WITH d AS (
    SELECT id, actor, payload, CASE WHEN regexp_matches(created_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|\+00:00)$') THEN try_strptime(substr(created_at, 1, 19), '%Y-%m-%dT%H:%M:%S') END AS time, CAST(regexp_extract(archive_file, '^([0-9]{4}-[0-9]{2}-[0-9]{2})/', 1) AS DATE) + to_hours(CAST(regexp_extract(archive_file, '-([0-9]{1,2})\.json\.gz$', 1) AS INTEGER)) AS file_hour,
           CAST(regexp_extract(archive_file, '^([0-9]{4}-[0-9]{2}-[0-9]{2})/', 1) AS DATE) AS day
    FROM activity_events
)
SELECT day, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT id) AS BIGINT) AS distinct_ids,
       CAST(count_if(actor IS NULL OR actor.id IS NULL) AS BIGINT) AS null_actor_rows,
       CAST(count_if(time IS NULL) AS BIGINT) AS null_time_rows,
       CAST(count_if(payload IS NULL) AS BIGINT) AS no_payload_rows,
       CAST(count_if(time < file_hour) AS BIGINT) AS late_rows
FROM d
GROUP BY 1
