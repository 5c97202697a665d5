WITH snapshots AS (SELECT * FROM ${snapshot_archive}),
payloads AS MATERIALIZED (SELECT * FROM ${pair_payloads} JOIN ${runs} USING (run_date)),
compared AS (
    SELECT run_date, ent_num, country, bool_or(is_later) AS later, bool_or(NOT is_later) AS earlier
    FROM (
        SELECT run_date, ent_num, country, payload, true AS is_later FROM payloads WHERE run_no > 1
        UNION ALL
        SELECT next_run, ent_num, country, payload, false FROM payloads WHERE next_run IS NOT NULL
    )
    GROUP BY run_date, ent_num, country, payload
)
SELECT run_date, ent_num, country,
    CASE WHEN NOT bool_or(earlier) THEN 'added' WHEN NOT bool_or(later) THEN 'removed'
        ELSE 'amended' END AS change_type,
    count(*) FILTER (NOT earlier) AS payloads_gained,
    count(*) FILTER (NOT later) AS payloads_lost
FROM compared
GROUP BY run_date, ent_num, country HAVING payloads_gained + payloads_lost > 0
