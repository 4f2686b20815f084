-- archive_volume_check: rows per hourly file against the median of the same weekday and hour
WITH hours AS (
    SELECT CAST(d AS DATE) AS day, CAST(h AS INTEGER) AS hour
    FROM range(DATE '2024-02-05', DATE '2024-03-25', INTERVAL 1 DAY) days(d), range(24) hours(h)
), delivered AS (
    SELECT day, hour, count(archive_file) AS delivered_rows
    FROM hours LEFT JOIN activity_events
      ON archive_file = strftime(day, '%Y-%m-%d') || '/' || strftime(day, '%Y-%m-%d') || '-' || hour || '.json.gz'
    GROUP BY 1, 2
), usual AS (
    SELECT a.day, a.hour, a.delivered_rows, median(b.delivered_rows) AS usual_rows
    FROM delivered a LEFT JOIN delivered b
      ON a.hour = b.hour AND a.day <> b.day AND dayofweek(a.day) = dayofweek(b.day)
    GROUP BY 1, 2, 3
)
SELECT day, hour, delivered_rows, usual_rows, delivered_rows / nullif(usual_rows, 0) AS ratio
FROM usual
