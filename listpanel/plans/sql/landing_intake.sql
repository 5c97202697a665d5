WITH verdicts AS MATERIALIZED (
    SELECT run_date, count(*) FILTER (status = 'missing')::INT AS missing_files,
        sum(bad)::BIGINT AS bad_records, sum(kept)::BIGINT AS kept_records,
        CASE
            WHEN missing_files > 0 THEN 'missing_file'
            WHEN bad_records > 0 THEN 'bad_record'
            WHEN run_date < (SELECT max(rep_date) FROM prior_history) THEN 'backdated'
            ELSE 'merged'
        END AS outcome
    FROM ${delivery_validation}
    GROUP BY run_date
), merged_runs AS (SELECT run_date FROM verdicts WHERE outcome = 'merged'),
snapshots AS (SELECT * FROM ${snapshot_from_files}),
sizes AS MATERIALIZED (
    SELECT step, count(*) AS history_rows, count(DISTINCT payload) AS versions,
        count(DISTINCT (ent_num, country)) AS pairs,
        count(DISTINCT (ent_num, country)) FILTER (closed_now) AS closed_pairs
    FROM ${payloads_by_step}
    GROUP BY step
)
SELECT run_date, outcome, missing_files, bad_records, kept_records,
    if(outcome = 'merged', coalesce(later.versions, 0) - coalesce(earlier.versions, 0), 0)
        AS new_versions,
    if(outcome = 'merged', coalesce(later.pairs, 0) - coalesce(earlier.pairs, 0), 0) AS new_pairs,
    if(outcome = 'merged', coalesce(later.closed_pairs, 0), 0) AS removed_pairs,
    coalesce(later.history_rows, 0) AS history_rows
FROM (
    SELECT *, count(*) FILTER (outcome = 'merged') OVER (ORDER BY run_date) AS merges FROM verdicts
)
LEFT JOIN sizes later ON later.step = merges
LEFT JOIN sizes earlier ON earlier.step = merges - 1
