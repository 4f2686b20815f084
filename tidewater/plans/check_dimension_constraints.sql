-- check_dimension_constraints: violations per table and rule of the stored dimensions
WITH a AS (SELECT * FROM actor_dim_prior), r AS (SELECT * FROM repo_dim_prior),
overlapping AS (
    SELECT DISTINCT x.actor_id, x.actor_login
    FROM a x JOIN a y ON x.actor_id = y.actor_id AND x.actor_login = y.actor_login
     AND (x.id <> y.id OR x.dwh_start <> y.dwh_start)
     AND x.dwh_start < y.dwh_end AND y.dwh_start < x.dwh_end
)
SELECT 'actors' AS table_name, 'id_not_null' AS rule, CAST(count_if(id IS NULL) AS BIGINT) AS violations FROM a
UNION ALL SELECT 'actors', 'id_unique', CAST(count(*) AS BIGINT) FROM (SELECT id FROM a WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
UNION ALL SELECT 'actors', 'member_not_null', CAST(count_if(actor_id IS NULL OR actor_login IS NULL) AS BIGINT) FROM a
UNION ALL SELECT 'actors', 'version_unique', CAST(count(*) AS BIGINT) FROM (SELECT 1 FROM a GROUP BY actor_id, actor_login, dwh_start HAVING count(*) > 1)
UNION ALL SELECT 'actors', 'open_unique', CAST(count(*) AS BIGINT) FROM (SELECT 1 FROM a WHERE dwh_end = DATE '9999-12-31' GROUP BY actor_id, actor_login HAVING count(*) >= 2)
UNION ALL SELECT 'actors', 'account_open', CAST(count(*) AS BIGINT) FROM (SELECT actor_id FROM a GROUP BY actor_id HAVING count_if(dwh_end = DATE '9999-12-31') = 0)
UNION ALL SELECT 'actors', 'no_overlap', CAST(count(*) AS BIGINT) FROM overlapping
UNION ALL SELECT 'actors', 'valid_interval', CAST(count_if(NOT COALESCE(dwh_end > dwh_start, false)) AS BIGINT) FROM a
UNION ALL SELECT 'repos', 'id_not_null', CAST(count_if(id IS NULL) AS BIGINT) FROM r
UNION ALL SELECT 'repos', 'id_unique', CAST(count(*) AS BIGINT) FROM (SELECT id FROM r WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
UNION ALL SELECT 'repos', 'member_not_null', CAST(count_if(repo_id IS NULL OR repo_name IS NULL) AS BIGINT) FROM r
UNION ALL SELECT 'repos', 'member_unique', CAST(count(*) AS BIGINT) FROM (SELECT 1 FROM r GROUP BY repo_id, repo_name HAVING count(*) > 1)
