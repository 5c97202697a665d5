WITH histories AS MATERIALIZED (SELECT 0 AS step, * FROM ${history_backfill})
SELECT * EXCLUDE (step) FROM ${panels_by_step}
