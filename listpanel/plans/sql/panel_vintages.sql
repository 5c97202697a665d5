WITH snapshots AS (SELECT * FROM ${snapshot_archive}),
merged_runs AS (SELECT * FROM ${runs}),
histories AS MATERIALIZED (SELECT * FROM ${history_steps}),
panels AS MATERIALIZED (SELECT * FROM ${panels_by_step})
SELECT run_date AS vintage, this.* EXCLUDE (step, yrqtr, yrmon),
    this.levels - earlier.levels AS revision
FROM panels this
JOIN merged_runs ON run_no = this.step
LEFT JOIN panels earlier
    ON earlier.step = this.step - 1 AND earlier.country = this.country AND earlier.date = this.date
