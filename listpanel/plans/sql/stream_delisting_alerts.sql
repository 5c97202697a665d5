SELECT ent_num, next_run AS missing_on, run_date AS last_seen,
    lead(run_date) OVER (PARTITION BY ent_num ORDER BY run_date) AS back_on
FROM ${main_records} JOIN ${runs} USING (run_date)
QUALIFY back_on IS DISTINCT FROM next_run
