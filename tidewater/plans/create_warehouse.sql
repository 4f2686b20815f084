-- create_warehouse: columns of the warehouse tables with types and nullability
SELECT * FROM (VALUES
       ('actors', 'id', 'BIGINT', false),
       ('actors', 'actor_id', 'BIGINT', false),
       ('actors', 'actor_login', 'STRING', false),
       ('actors', 'display_login', 'STRING', true),
       ('actors', 'dwh_start', 'DATE', true),
       ('actors', 'dwh_end', 'DATE', true),
       ('repos', 'id', 'BIGINT', false),
       ('repos', 'repo_id', 'BIGINT', false),
       ('repos', 'repo_name', 'STRING', false),
       ('repos', 'dwh_start', 'DATE', true),
       ('repos', 'dwh_end', 'DATE', true),
       ('events_dict', 'id', 'BIGINT', false),
       ('events_dict', 'event', 'STRING', false),
       ('events_dict', 'dwh_start', 'DATE', true),
       ('events_dict', 'dwh_end', 'DATE', true),
       ('fact_events', 'id', 'BIGINT', false),
       ('fact_events', 'actor_key', 'BIGINT', false),
       ('fact_events', 'repo_key', 'BIGINT', false),
       ('fact_events', 'event_type_key', 'BIGINT', false),
       ('fact_events', 'time', 'TIMESTAMP', false),
       ('fact_events', 'dwh_start', 'DATE', true),
       ('fact_events', 'dwh_end', 'DATE', true),
       ('events_staging', 'created_at', 'STRING', true),
       ('events_staging', 'actor_id', 'BIGINT', true),
       ('events_staging', 'actor_login', 'STRING', true),
       ('events_staging', 'repo_id', 'BIGINT', true),
       ('events_staging', 'repo_name', 'STRING', true),
       ('events_staging', 'type', 'STRING', true),
       ('events_dict_staging', 'event', 'STRING', true),
       ('actors_staging', 'actor_id', 'BIGINT', true),
       ('actors_staging', 'actor_login', 'STRING', true),
       ('repos_staging', 'repo_id', 'BIGINT', true),
       ('repos_staging', 'repo_name', 'STRING', true)
) AS catalog(table_name, column_name, data_type, nullable)
