SELECT * FROM (
    SELECT ent_num,
        CASE WHEN NOT list_contains(${null_tokens},
                COLUMNS(* EXCLUDE (ent_num, program_cat, run_date, landed_at)))
            THEN COLUMNS(* EXCLUDE (ent_num, program_cat, run_date, landed_at)) END,
        program_cat, run_date, landed_at
    FROM feed_entities
)
WHERE sdn_name IS NOT NULL
