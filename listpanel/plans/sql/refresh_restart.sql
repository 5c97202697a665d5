WITH merged_runs AS (
    SELECT DISTINCT run_date FROM ${delivery_validation}
    WHERE accepted AND run_date >= (SELECT max(rep_date) FROM prior_history)
), snapshots AS (SELECT * FROM ${snapshot_from_files})
SELECT * EXCLUDE (step, run_date, closed_now) FROM ${history_steps}
QUALIFY step = max(step) OVER ()
