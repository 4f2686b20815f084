-- trending_repos_weekly: repositories ranked by the rise of their new stars against the week before
WITH stars AS (
    SELECT repo.id AS repo_id, repo.name AS name, actor.id AS actor_id,
           CASE WHEN regexp_matches(created_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|\+00:00)$') THEN try_strptime(substr(created_at, 1, 19), '%Y-%m-%dT%H:%M:%S') END AS time
    FROM activity_events WHERE type = 'WatchEvent'
),
weekly AS (
    SELECT CAST(date_trunc('week', time) AS DATE) AS week, repo_id, count(DISTINCT actor_id) AS stars,
           arg_max(name, struct_pack(t := time, n := name)) FILTER (WHERE name IS NOT NULL) AS repo_name
    FROM stars WHERE time IS NOT NULL AND repo_id IS NOT NULL AND actor_id IS NOT NULL
    GROUP BY 1, 2
),
rises AS (
    SELECT w.week, w.repo_id, w.repo_name, w.stars, coalesce(p.stars, 0) AS previous_stars,
           w.stars - coalesce(p.stars, 0) AS rise
    FROM weekly w LEFT JOIN weekly p ON p.repo_id = w.repo_id AND p.week = w.week - 7
    WHERE w.week > (SELECT min(week) FROM weekly)
)
SELECT week, CAST(row_number() OVER (PARTITION BY week ORDER BY rise DESC, repo_id) AS INTEGER) AS rn,
       repo_id, repo_name, stars, previous_stars, rise
FROM rises WHERE rise > 0
QUALIFY rn <= 20
