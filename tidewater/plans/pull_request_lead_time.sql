-- pull_request_lead_time: pull requests opened per month and repository, closed ones and their median hours
WITH timed AS (
    SELECT payload.action AS action, payload.number AS number, repo.id AS repo_id,
           CASE WHEN regexp_matches(created_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|\+00:00)$')
              THEN try_strptime(substr(created_at, 1, 19), '%Y-%m-%dT%H:%M:%S') END AS time
    FROM activity_events
    WHERE type = 'PullRequestEvent' AND payload.number IS NOT NULL AND repo.id IS NOT NULL
), opened AS (
    SELECT repo_id, number, min(time) AS start
    FROM timed WHERE action = 'opened' AND time IS NOT NULL GROUP BY 1, 2
), pulls AS (
    SELECT o.repo_id, o.number, start, min(time) AS stop
    FROM opened o LEFT JOIN timed c
      ON c.repo_id = o.repo_id AND c.number = o.number AND c.action = 'closed' AND c.time >= start
    GROUP BY 1, 2, 3
)
SELECT CAST(date_trunc('month', start) AS DATE) AS month, repo_id, count(*) AS opened,
       count(stop) AS closed, median(date_diff('second', start, stop) / 3600) AS median_hours
FROM pulls
GROUP BY 1, 2
