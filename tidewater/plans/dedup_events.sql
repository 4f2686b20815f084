-- dedup_events: one row per event id
SELECT DISTINCT ON (id) id, type, created_at, actor.id AS actor_id, actor.login AS actor_login,
       repo.id AS repo_id, repo.name AS repo_name, archive_file
FROM activity_events
