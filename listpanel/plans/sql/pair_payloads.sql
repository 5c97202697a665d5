-- The distinct payloads of each run and pair in the enclosing statement's "snapshots".
SELECT DISTINCT rep_date AS run_date, ent_num, country,
    struct_pack(*COLUMNS(* EXCLUDE (rep_date))) AS payload
FROM snapshots
WHERE ent_num IS NOT NULL AND country IS NOT NULL
