SELECT e.run_date, e.program_cat, e.ent_num, sdn_name, add_num, country
FROM ${clean_entities} e LEFT JOIN ${clean_addresses} a
    ON a.run_date = e.run_date AND a.program_cat = e.program_cat AND a.ent_num = e.ent_num
    AND a.landed_at BETWEEN e.landed_at - INTERVAL 24 HOUR AND e.landed_at + INTERVAL 24 HOUR
