WITH snapshots AS (SELECT * FROM ${snapshot_archive}),
merged_runs AS (SELECT * FROM ${runs}),
known AS (
    SELECT * EXCLUDE (step, run_date, closed_now), min(run_date) AS known_from, max(step) AS run_no
    FROM ${history_steps}
    WHERE step > 0
    GROUP BY ALL
)
SELECT known.* EXCLUDE (run_no), next_run AS known_to FROM known JOIN merged_runs USING (run_no)
