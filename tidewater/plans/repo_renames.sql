-- repo_renames: each repository rename with the time the new name appeared
WITH ev AS (
    SELECT repo.id AS repo_id, repo.name AS repo_name, CASE WHEN regexp_matches(created_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|\+00:00)$') THEN try_strptime(substr(created_at, 1, 19), '%Y-%m-%dT%H:%M:%S') END AS time
    FROM activity_events
),
names AS (
    SELECT repo_id, repo_name, min(time) AS first_seen
    FROM ev
    WHERE repo_id IS NOT NULL AND repo_name IS NOT NULL AND time IS NOT NULL
    GROUP BY 1, 2
),
seq AS (
    SELECT *, lag(repo_name) OVER (PARTITION BY repo_id ORDER BY first_seen, repo_name) AS previous_name
    FROM names
)
SELECT repo_id, previous_name, repo_name, first_seen FROM seq WHERE previous_name IS NOT NULL
