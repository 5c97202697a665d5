WITH holders AS MATERIALIZED (
    SELECT ent_num, [address, locality, country] AS key FROM ${latest_places}
), nodes AS (
    SELECT ent_num FROM ${main_records} WHERE run_date = (SELECT max(run_date) FROM feed_entities)
)
SELECT ent_num, group_id AS network_id, group_size AS network_size FROM ${connected_groups}
