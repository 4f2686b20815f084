-- archive_gaps: expected hourly files without a successful fetch
WITH days AS (
    SELECT CAST(unnest(generate_series(DATE '2024-02-05', DATE '2024-03-24', INTERVAL 1 DAY)) AS DATE) AS day
),
hours AS (SELECT day, CAST(unnest(range(0, 24)) AS INTEGER) AS hour FROM days),
expected AS (
    SELECT day, hour, strftime(day, '%Y-%m-%d') || '/' || strftime(day, '%Y-%m-%d') || '-' || hour || '.json.gz' AS path
    FROM hours
)
SELECT * FROM expected
WHERE path NOT IN (SELECT path FROM fetch_log WHERE http_status = 200)
