WITH changed AS (
    SELECT *, struct_pack(*COLUMNS(* EXCLUDE (rep_date, removal_date, add_date))) AS payload
    FROM (SELECT * FROM ${history_update} EXCEPT SELECT * FROM prior_history)
), known AS (
    SELECT DISTINCT struct_pack(*COLUMNS(* EXCLUDE (rep_date, removal_date, add_date))) AS payload
    FROM prior_history
)
SELECT changed.* EXCLUDE (payload),
    CASE WHEN known.payload IS NULL THEN 'insert' ELSE 'update' END AS change_type
FROM changed LEFT JOIN known ON changed.payload IS NOT DISTINCT FROM known.payload
