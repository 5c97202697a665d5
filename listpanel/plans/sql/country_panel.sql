WITH histories AS (SELECT 0 AS step, * FROM prior_history)
SELECT * EXCLUDE (step) FROM ${panels_by_step}
