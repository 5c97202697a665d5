WITH snapshots AS MATERIALIZED (SELECT * FROM ${snapshot_archive}),
old AS (
    WITH merged_runs AS (SELECT * FROM ${runs})
    SELECT * FROM ${payloads_by_step} QUALIFY step = max(step) OVER ()
), corrected AS (
    WITH merged_runs AS (SELECT * FROM ${runs} WHERE run_date <> DATE '2023-11-30')
    SELECT * FROM ${payloads_by_step} QUALIFY step = max(step) OVER ()
)
SELECT unnest(old.payload), if(corrected.step IS NULL, 'dropped', 'redated') AS correction,
    corrected.rep_date, corrected.removal_date, corrected.add_date,
    old.rep_date AS old_rep_date, old.removal_date AS old_removal_date, old.add_date AS old_add_date
FROM old LEFT JOIN corrected ON old.payload IS NOT DISTINCT FROM corrected.payload
WHERE old.rep_date IS DISTINCT FROM corrected.rep_date
    OR old.removal_date IS DISTINCT FROM corrected.removal_date
    OR old.add_date IS DISTINCT FROM corrected.add_date
