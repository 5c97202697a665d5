WITH held AS (
    SELECT 'entities' AS feed, ent_num, sdn_name, sdn_type, program, title, call_sign, vess_type,
        tonnage, grt, vess_flag, vess_owner, remarks, program_cat, rep_date, removal_date
    FROM prior_history
    WHERE coalesce(sdn_name, sdn_type, program, title, call_sign, vess_type, tonnage, grt,
        vess_flag, vess_owner, remarks) IS NOT NULL
    UNION ALL BY NAME
    SELECT 'addresses' AS feed, ent_num, add_num, address, locality, country, add_remarks,
        program_cat, rep_date, removal_date
    FROM prior_history
    WHERE coalesce(add_num::VARCHAR, address, locality, country, add_remarks) IS NOT NULL
    UNION ALL BY NAME
    SELECT 'aliases' AS feed, ent_num, alt_num, alt_type, alt_name, alt_remarks,
        program_cat, rep_date, removal_date
    FROM prior_history
    WHERE coalesce(alt_num::VARCHAR, alt_type, alt_name, alt_remarks) IS NOT NULL
    UNION ALL BY NAME
    SELECT 'comments' AS feed, ent_num, remarks_cont, program_cat, rep_date, removal_date
    FROM prior_history
    WHERE remarks_cont IS NOT NULL
)
SELECT * EXCLUDE (program_cat, rep_date, removal_date), program_cat, min(rep_date) AS first_seen,
    CASE WHEN bool_and(removal_date IS NOT NULL) THEN max(removal_date) END AS removed_on,
    count(*) AS history_rows
FROM held
GROUP BY ALL
