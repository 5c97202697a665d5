WITH flagged AS (
    SELECT ent_num, country, rep_date,
        struct_pack(*COLUMNS(* EXCLUDE (rep_date, removal_date, add_date))) AS payload,
        rep_date = min(rep_date) OVER (PARTITION BY ent_num, country, sdn_name, sdn_type, program,
            title, call_sign, vess_type, tonnage, grt, vess_flag, vess_owner, remarks)
            AS new_details,
        rep_date = min(rep_date) OVER (PARTITION BY ent_num, country, program) AS new_program,
        rep_date = min(rep_date) OVER (PARTITION BY ent_num, country, add_num, address, locality,
            add_remarks) AS new_address,
        rep_date = min(rep_date) OVER (PARTITION BY ent_num, country, alt_num, alt_type, alt_name,
            alt_remarks) AS new_alias,
        rep_date = min(rep_date) OVER (PARTITION BY ent_num, country, remarks_cont) AS new_comment,
        rep_date = min(rep_date) OVER (PARTITION BY ent_num, country, program_cat) AS new_list
    FROM prior_history
    QUALIFY rep_date > min(rep_date) OVER (PARTITION BY ent_num, country)
)
SELECT ent_num, country, rep_date, count(DISTINCT payload) AS versions, bool_or(COLUMNS('^new_'))
FROM flagged GROUP BY ent_num, country, rep_date
