WITH stored AS (SELECT * FROM prior_history)
SELECT * FROM ${first_run_merge}
