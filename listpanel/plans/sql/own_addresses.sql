SELECT * FROM ${clean_addresses} SEMI JOIN ${clean_entities} USING (run_date, program_cat, ent_num)
