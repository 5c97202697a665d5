WITH texts AS MATERIALIZED (
    SELECT ent_num, true AS is_mention, item_value AS text
    FROM ${remark_items} WHERE kind = 'Linked To:'
    UNION ALL
    SELECT ent_num, false, sdn_name FROM ${main_records}
    WHERE run_date = (SELECT max(run_date) FROM feed_entities)
), names AS MATERIALIZED (SELECT * FROM texts JOIN ${folded_texts} USING (text) WHERE folded <> '')
SELECT DISTINCT mention.ent_num, mention.folded AS linked_name, bearer.ent_num AS target_num
FROM names mention LEFT JOIN names bearer
    ON NOT bearer.is_mention AND bearer.folded = mention.folded
    AND bearer.ent_num <> mention.ent_num
WHERE mention.is_mention
