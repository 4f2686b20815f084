-- contributor_retention: new contributors per week and how many return in later weeks
WITH timed AS (
    SELECT actor.id AS actor_id,
           CASE WHEN regexp_matches(created_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|\+00:00)$')
              THEN try_strptime(substr(created_at, 1, 19), '%Y-%m-%dT%H:%M:%S') END AS time
    FROM activity_events
    WHERE type = 'PullRequestEvent' AND payload.action = 'opened' AND actor.id IS NOT NULL
), active AS (
    SELECT DISTINCT actor_id, CAST(date_trunc('week', time) AS DATE) AS week
    FROM timed WHERE time IS NOT NULL
), first AS (
    SELECT actor_id, min(week) AS cohort_week FROM active GROUP BY 1
), cohorts AS (
    SELECT cohort_week, count(*) AS cohort_size FROM first GROUP BY 1
), grid AS (
    SELECT cohort_week, cohort_size, unnest(range(0, (SELECT max(week) FROM active) - cohort_week + 1, 7)) // 7 AS weeks_later
    FROM cohorts
)
SELECT cohort_week, CAST(weeks_later AS INTEGER) AS weeks_later, cohort_size,
       (SELECT count(*) FROM active JOIN first USING (actor_id)
        WHERE first.cohort_week = grid.cohort_week
          AND active.week = grid.cohort_week + CAST(7 * weeks_later AS INTEGER)) AS active_contributors
FROM grid
