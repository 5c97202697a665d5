WITH snapshots AS (SELECT * FROM ${snapshot_archive}),
merged_runs AS (
    SELECT run_date FROM ${feed_volume_check}
    WHERE feed IN ('entities', 'addresses')
    GROUP BY run_date HAVING NOT bool_or(suspect)
), histories AS MATERIALIZED (
    SELECT * FROM ${history_steps} QUALIFY step = max(step) OVER ()
)
SELECT * EXCLUDE (step) FROM ${panels_by_step}
