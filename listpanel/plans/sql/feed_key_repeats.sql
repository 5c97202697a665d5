SELECT feed, run_date, program_cat, key_value, count(*) AS copies, count(DISTINCT r) AS variants
FROM ${clean_rows} r
WHERE key_value IS NOT NULL
GROUP BY ALL HAVING copies > 1
