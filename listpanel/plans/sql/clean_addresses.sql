SELECT ent_num, add_num,
    CASE WHEN NOT list_contains(${null_tokens}, COLUMNS('^(address|locality|country|add_remarks)$'))
        THEN COLUMNS('^(address|locality|country|add_remarks)$') END,
    program_cat, run_date, landed_at
FROM feed_addresses
WHERE add_num IS NOT NULL
