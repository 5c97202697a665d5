SELECT * FROM ${clean_entities}
WHERE ent_num IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY ent_num, run_date
    ORDER BY program_cat = 'SDN' DESC, landed_at DESC, sdn_name, sdn_type NULLS FIRST,
        program NULLS FIRST, title NULLS FIRST, call_sign NULLS FIRST, vess_type NULLS FIRST,
        tonnage NULLS FIRST, grt NULLS FIRST, vess_flag NULLS FIRST, vess_owner NULLS FIRST,
        remarks NULLS FIRST
)
