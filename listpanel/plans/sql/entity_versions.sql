WITH records AS (
    SELECT ent_num, run_date, run_no, next_run,
        struct_pack(sdn_name, sdn_type, program, title, call_sign, vess_type, tonnage, grt,
            vess_flag, vess_owner, remarks, program_cat) AS record
    FROM ${main_records} JOIN ${runs} USING (run_date)
), stretches AS (
    SELECT ent_num, record, min(run_date) AS valid_from, arg_max_null(next_run, run_no) AS valid_to
    FROM (
        SELECT *,
            run_no - row_number() OVER (PARTITION BY ent_num, record ORDER BY run_no) AS island
        FROM records
    )
    GROUP BY ent_num, record, island
)
SELECT ent_num, (row_number() OVER (PARTITION BY ent_num ORDER BY valid_from))::INT AS version_no,
    valid_from, valid_to, record.*
FROM stretches
