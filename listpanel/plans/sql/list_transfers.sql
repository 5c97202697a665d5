WITH memberships AS (
    SELECT ent_num, run_date,
        if(count(DISTINCT program_cat) = 2, 'both', min(program_cat)) AS membership
    FROM ${clean_entities} GROUP BY ent_num, run_date
)
SELECT later.ent_num, later.run_date, earlier.membership AS from_list,
    later.membership AS to_list, sdn_name
FROM memberships later
JOIN ${main_records} USING (ent_num, run_date)
JOIN ${runs} USING (run_date)
JOIN memberships earlier ON earlier.ent_num = later.ent_num AND earlier.run_date = previous_run
WHERE earlier.membership <> later.membership
