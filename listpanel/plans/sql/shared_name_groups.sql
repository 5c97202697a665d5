WITH texts AS (
    SELECT ent_num, sdn_name AS text FROM prior_history
    UNION
    SELECT ent_num, alt_name FROM prior_history WHERE alt_remarks IS DISTINCT FROM 'weak'
), holders AS MATERIALIZED (
    SELECT ent_num, folded AS key FROM texts JOIN ${folded_texts} USING (text) WHERE folded <> ''
), nodes AS (SELECT DISTINCT ent_num FROM prior_history)
SELECT * FROM ${connected_groups}
