-- fork_to_pull_request: accounts that fork a repository and open a pull request there within 14 days
WITH timed AS (
    SELECT type, payload.action AS action, actor.id AS actor_id, repo.id AS repo_id,
           CASE WHEN regexp_matches(created_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|\+00:00)$')
              THEN try_strptime(substr(created_at, 1, 19), '%Y-%m-%dT%H:%M:%S') END AS time
    FROM activity_events
), forks AS (
    SELECT repo_id, actor_id, min(time) AS forked
    FROM timed
    WHERE type = 'ForkEvent' AND time IS NOT NULL AND actor_id IS NOT NULL AND repo_id IS NOT NULL
    GROUP BY 1, 2
), converted AS (
    SELECT f.repo_id, f.actor_id, forked, min(time) AS pulled
    FROM forks f LEFT JOIN timed p
      ON p.repo_id = f.repo_id AND p.actor_id = f.actor_id AND p.type = 'PullRequestEvent'
     AND p.action = 'opened' AND p.time BETWEEN forked AND forked + INTERVAL 336 HOUR
    GROUP BY 1, 2, 3
)
SELECT repo_id, count(*) AS forkers, count(pulled) AS contributors,
       median(date_diff('second', forked, pulled) / 3600) AS median_hours
FROM converted
GROUP BY 1
