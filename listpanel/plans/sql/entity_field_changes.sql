WITH cells AS MATERIALIZED (
    SELECT ent_num, run_date, field_name, text FROM ${main_records}
    UNPIVOT INCLUDE NULLS (text FOR field_name IN (sdn_name, sdn_type, program, title, call_sign,
        vess_type, tonnage, grt, vess_flag, vess_owner, remarks))
)
SELECT later.ent_num, later.run_date, later.field_name,
    earlier.text AS old_value, later.text AS new_value
FROM cells later JOIN ${runs} USING (run_date)
JOIN cells earlier ON earlier.run_date = previous_run AND earlier.ent_num = later.ent_num
    AND earlier.field_name = later.field_name
WHERE earlier.text IS DISTINCT FROM later.text
