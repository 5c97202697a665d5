WITH snapshots AS (SELECT * FROM ${snapshot_archive}),
merged_runs AS (SELECT * FROM ${runs}),
histories AS MATERIALIZED (SELECT * FROM ${history_steps}),
panels AS MATERIALIZED (SELECT * FROM ${panels_by_step})
SELECT run_date, run_no >= max(run_no) OVER () - 1 AS kept,
    (SELECT count(*) FROM histories WHERE step = run_no) AS history_rows,
    (SELECT count(*) FROM histories WHERE step = run_no AND removal_date IS NULL) AS open_rows,
    (SELECT count(*) FROM panels WHERE step = run_no) AS panel_rows
FROM merged_runs
