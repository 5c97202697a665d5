SELECT ent_num, alt_num,
    CASE WHEN NOT list_contains(${null_tokens}, COLUMNS('^alt_(type|name|remarks)$'))
        THEN COLUMNS('^alt_(type|name|remarks)$') END,
    program_cat, run_date, landed_at
FROM feed_aliases
WHERE alt_num IS NOT NULL
