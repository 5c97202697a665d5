WITH histories AS MATERIALIZED (SELECT 0 AS step, * FROM ${refresh_restart})
SELECT * EXCLUDE (step) FROM ${panels_by_step}
