-- archive_manifest: hourly files needed by each valid load request
WITH v AS (
    SELECT request_id, period,
           COALESCE(regexp_full_match(period, '[0-9]{4}-[0-9]{2}(-[0-9]{2})?')
                    AND TRY_CAST(substr(period, 1, 4) AS INTEGER) BETWEEN 2010 AND 2024
                    AND TRY_CAST(substr(period, 6, 2) AS INTEGER) BETWEEN 1 AND 12
                    AND try_strptime(CASE WHEN length(period) = 7 THEN period || '-01' ELSE period END,
                                     '%Y-%m-%d') IS NOT NULL, false) AS is_valid
    FROM load_requests
),
r AS (
    SELECT request_id, CAST(strptime(CASE WHEN length(period) = 7 THEN period || '-01' ELSE period END,
                                     '%Y-%m-%d') AS DATE) AS first_day, length(period) = 7 AS is_month
    FROM v WHERE is_valid
),
days AS (
    SELECT request_id, CAST(unnest(generate_series(first_day,
               CASE WHEN is_month THEN last_day(first_day) ELSE first_day END, INTERVAL 1 DAY)) AS DATE) AS day
    FROM r
),
hours AS (SELECT request_id, day, CAST(unnest(range(0, 24)) AS INTEGER) AS hour FROM days)
SELECT request_id, day, hour, strftime(day, '%Y-%m-%d') || '/' || strftime(day, '%Y-%m-%d') || '-' || hour || '.json.gz' AS path
FROM hours
