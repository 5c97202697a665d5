WITH stored AS (SELECT * FROM prior_history WHERE false)
SELECT * FROM ${first_run_merge}
