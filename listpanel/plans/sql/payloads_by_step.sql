-- The rows of history_steps, each with its whole payload as one value too.
SELECT *, struct_pack(
    *COLUMNS(* EXCLUDE (step, run_date, closed_now, rep_date, removal_date, add_date))
) AS payload
FROM ${history_steps}
