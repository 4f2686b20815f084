-- related_repos: every two repositories with a common contributor, ranked by overlap
WITH people AS (
    SELECT DISTINCT repo.id AS repo_id, actor.id AS actor_id FROM activity_events
    WHERE (type = 'ForkEvent' OR (type IN ('PullRequestEvent', 'IssuesEvent') AND payload.action = 'opened'))
      AND repo.id IS NOT NULL AND actor.id IS NOT NULL AND NOT coalesce(ends_with(actor.login, '[bot]'), false)
),
sizes AS (
    SELECT repo_id, count(*) AS n FROM people GROUP BY 1
),
common AS (
    SELECT a.repo_id, b.repo_id AS related_repo_id, count(*) AS shared
    FROM people a JOIN people b ON a.actor_id = b.actor_id AND a.repo_id <> b.repo_id GROUP BY 1, 2
),
scored AS (
    SELECT c.repo_id, c.related_repo_id, shared, shared / (a.n + b.n - shared) AS similarity
    FROM common c JOIN sizes a ON a.repo_id = c.repo_id JOIN sizes b ON b.repo_id = c.related_repo_id
)
SELECT repo_id, CAST(row_number() OVER w AS INTEGER) AS rn, related_repo_id, shared AS shared_contributors, similarity
FROM scored WINDOW w AS (PARTITION BY repo_id ORDER BY similarity DESC, related_repo_id)
QUALIFY rn <= 10
