-- The history before (step 0) and after each run of the enclosing statement's "merged_runs".
WITH RECURSIVE schedule AS MATERIALIZED (
    SELECT run_date, row_number() OVER (ORDER BY run_date) AS step FROM merged_runs
), incoming AS MATERIALIZED (
    SELECT step, run_date, payload FROM ${pair_payloads} JOIN schedule USING (run_date)
), steps AS (
    SELECT 0::BIGINT AS step, NULL::DATE AS run_date,
        struct_pack(*COLUMNS(* EXCLUDE (rep_date, removal_date, add_date))) AS payload,
        rep_date, removal_date, add_date, false AS closed_now
    FROM prior_history
    UNION ALL (
        WITH both_sides AS (
            SELECT schedule.step, schedule.run_date, payload, rep_date, removal_date, add_date
            FROM steps JOIN schedule ON schedule.step = steps.step + 1
            UNION ALL
            SELECT step, run_date, payload, run_date, NULL, NULL
            FROM incoming WHERE step = (SELECT max(step) + 1 FROM steps)
        )
        SELECT * FROM ${merged_rows}
    )
)
SELECT step, run_date, closed_now, payload.*, rep_date, removal_date, add_date FROM steps
