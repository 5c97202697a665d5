SELECT run_date, files.program_cat, files.feed,
    count(record_id) AS row_count,
    count(DISTINCT ent_num) AS entities,
    coalesce(sum(files.width - list_count(f)), 0)::BIGINT AS null_fields,
    coalesce(sum(length(array_to_string(
        f[if(files.feed IN ('addresses', 'aliases'), 3, 2):], ''))), 0)::BIGINT AS text_chars
FROM (SELECT * FROM ${delivery_validation} JOIN ${delivery_files} USING (file_name)) files
LEFT JOIN ${accepted_records} USING (run_date, file_name)
WHERE accepted
GROUP BY ALL
