WITH listings AS MATERIALIZED (
    SELECT * FROM ${clean_entities} WHERE run_date = (SELECT max(run_date) FROM feed_entities)
), places AS MATERIALIZED (
    SELECT * FROM ${clean_addresses} SEMI JOIN listings USING (run_date, program_cat, ent_num)
    LEFT JOIN ${panel_countries} USING (country)
), texts AS MATERIALIZED (
    SELECT ent_num, 'alias' AS kind, alt_name AS text
    FROM ${clean_aliases} SEMI JOIN listings USING (run_date, program_cat, ent_num)
    UNION
    SELECT ent_num, 'code', trim(unnest(string_split(program, '] [')), ' ') FROM listings
), filled AS MATERIALIZED (SELECT * FROM texts SEMI JOIN ${folded_texts} USING (text))
SELECT ent_num, sdn_name, sdn_type,
    list_sort(ARRAY(SELECT DISTINCT program_cat FROM listings WHERE ent_num = m.ent_num)) AS lists,
    list_sort(ARRAY(SELECT text FROM filled WHERE ent_num = m.ent_num AND kind = 'code'))
        AS programs,
    list_sort(list_distinct(ARRAY(SELECT panel_country FROM places WHERE ent_num = m.ent_num)))
        AS countries,
    list_sort(ARRAY(SELECT text FROM filled WHERE ent_num = m.ent_num AND kind = 'alias'))
        AS aliases,
    (SELECT count(DISTINCT add_num) FROM places WHERE ent_num = m.ent_num) AS addresses
FROM ${main_records} m
WHERE run_date = (SELECT max(run_date) FROM feed_entities)
