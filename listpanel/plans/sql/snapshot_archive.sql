SELECT * EXCLUDE (program_cat, run_date), program_cat, run_date AS rep_date
FROM (SELECT * EXCLUDE (landed_at) FROM ${clean_entities})
LEFT JOIN (SELECT * EXCLUDE (landed_at) FROM ${clean_addresses})
    USING (run_date, program_cat, ent_num)
FULL JOIN (SELECT * EXCLUDE (landed_at) FROM ${clean_aliases})
    USING (run_date, program_cat, ent_num)
LEFT JOIN (SELECT * EXCLUDE (landed_at) FROM ${clean_comments})
    USING (run_date, program_cat, ent_num)
