WITH snapshots AS (SELECT * FROM ${snapshot_archive}),
merged_runs AS (SELECT * FROM ${runs}),
histories AS MATERIALIZED (SELECT * FROM ${history_steps})
SELECT ent_num, country, run_date, removal_date, count(*) AS rows_closed,
    (run_date - removal_date)::INT AS backdated_days,
    removal_date IN (SELECT rep_date FROM histories QUALIFY step = max(step) OVER ())
        AS on_panel_date
FROM histories WHERE closed_now
GROUP BY ent_num, country, run_date, removal_date
