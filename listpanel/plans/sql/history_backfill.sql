WITH snapshots AS (SELECT * FROM ${snapshot_archive}),
merged_runs AS (SELECT * FROM ${runs})
SELECT * EXCLUDE (step, run_date, closed_now) FROM ${history_steps}
QUALIFY step = max(step) OVER ()
