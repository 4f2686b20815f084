-- resolve_versioned_actor_keys: each kept row with the actor version valid on its UTC day
WITH ev AS (
    SELECT id AS event_id, type, created_at, CASE WHEN regexp_matches(created_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|\+00:00)$') THEN try_strptime(substr(created_at, 1, 19), '%Y-%m-%dT%H:%M:%S') END AS time,
           actor.id AS actor_id, actor.login AS actor_login, actor.display_login AS display_login,
           repo.id AS repo_id, repo.name AS repo_name, archive_file,
           (type = 'ForkEvent' OR (type IN ('PullRequestEvent', 'IssuesEvent') AND payload.action = 'opened')) IS TRUE AS kept
    FROM activity_events
),
k AS (SELECT row_number() OVER () AS rid, * FROM ev WHERE kept),
m AS (
    SELECT k.rid, arg_max(p.id, (p.dwh_start, p.id)) AS actor_key
    FROM k JOIN actor_dim_prior p
      ON p.actor_id = k.actor_id AND p.actor_login = k.actor_login
     AND p.dwh_start <= CAST(k.time AS DATE) AND CAST(k.time AS DATE) < p.dwh_end
    GROUP BY k.rid
)
SELECT k.event_id, k.actor_id, k.actor_login, k.time, m.actor_key
FROM k LEFT JOIN m USING (rid)
