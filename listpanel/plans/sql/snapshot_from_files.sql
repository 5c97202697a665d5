WITH kept AS MATERIALIZED (SELECT * FROM ${accepted_records})
SELECT ent_num, e.f[2] AS sdn_name, e.f[3] AS sdn_type, e.f[4] AS program, e.f[5] AS title,
    e.f[6] AS call_sign, e.f[7] AS vess_type, e.f[8] AS tonnage, e.f[9] AS grt,
    e.f[10] AS vess_flag, e.f[11] AS vess_owner, e.f[12] AS remarks,
    a.f[2]::BIGINT AS add_num, a.f[3] AS address, a.f[4] AS locality, a.f[5] AS country,
    a.f[6] AS add_remarks,
    n.f[2]::BIGINT AS alt_num, n.f[3] AS alt_type, n.f[4] AS alt_name, n.f[5] AS alt_remarks,
    c.f[2] AS remarks_cont, program_cat, run_date AS rep_date
FROM (SELECT * FROM kept WHERE feed = 'entities') e
LEFT JOIN (SELECT * FROM kept WHERE feed = 'addresses') a USING (run_date, program_cat, ent_num)
FULL JOIN (SELECT * FROM kept WHERE feed = 'aliases') n USING (run_date, program_cat, ent_num)
LEFT JOIN (SELECT * FROM kept WHERE feed = 'comments') c USING (run_date, program_cat, ent_num)
