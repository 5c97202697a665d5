SELECT *, feed = 'aliases' OR (feed = 'comments' AND EXISTS (
    SELECT 1 FROM ${clean_aliases} a
    WHERE a.run_date = o.run_date AND a.program_cat = o.program_cat AND a.ent_num = o.ent_num
)) AS in_snapshot
FROM (
    SELECT feed, run_date, program_cat, ent_num, count(*) AS orphan_rows
    FROM ${clean_rows} ANTI JOIN ${clean_entities} USING (run_date, program_cat, ent_num)
    WHERE feed <> 'entities'
    GROUP BY ALL
) o
