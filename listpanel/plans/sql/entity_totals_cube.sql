WITH texts AS (SELECT sdn_type AS text FROM prior_history),
placed AS (
    SELECT DISTINCT date, program_cat, coalesce(text, 'organisation') AS entity_type,
        panel_country AS country, ent_num
    FROM ${rows_in_force} JOIN ${panel_countries} USING (country)
    LEFT JOIN ${folded_texts} ON text = sdn_type
)
SELECT date, program_cat, entity_type, country, count(DISTINCT ent_num) AS entities
FROM placed GROUP BY date, CUBE (program_cat, entity_type, country)
