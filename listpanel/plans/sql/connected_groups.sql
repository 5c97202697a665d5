-- The enclosing statement's "nodes", grouped by chains of common keys in its "holders".
WITH RECURSIVE edges AS MATERIALIZED (
    SELECT DISTINCT a.ent_num AS src, b.ent_num AS dst FROM holders a JOIN holders b USING (key)
), reached AS (
    SELECT ent_num, ent_num AS other FROM nodes
    UNION
    SELECT ent_num, dst FROM reached JOIN edges ON src = other
)
SELECT ent_num, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY ent_num
