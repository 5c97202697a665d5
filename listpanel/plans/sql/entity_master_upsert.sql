SELECT * EXCLUDE (run_date, landed_at),
    min(run_date) OVER entity AS first_run, run_date AS last_run,
    run_date = (SELECT max(run_date) FROM feed_entities) AS is_listed
FROM ${main_records}
WINDOW entity AS (PARTITION BY ent_num)
QUALIFY run_date = max(run_date) OVER entity
