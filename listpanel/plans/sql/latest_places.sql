WITH latest AS MATERIALIZED (
    SELECT * FROM ${own_addresses} WHERE run_date = (SELECT max(run_date) FROM feed_entities)
), texts AS (SELECT unnest([address, locality, country]) AS text FROM latest),
folds AS MATERIALIZED (SELECT * FROM ${folded_texts})
SELECT ent_num, add_num, a.folded AS address, coalesce(l.folded, '') AS locality,
    coalesce(c.folded, '') AS country
FROM latest JOIN folds a ON a.text = latest.address AND a.folded <> ''
LEFT JOIN folds l ON l.text = latest.locality
LEFT JOIN folds c ON c.text = latest.country
