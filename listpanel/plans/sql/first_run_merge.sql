-- The first run merged into the enclosing statement's "stored".
WITH aligned AS (
    SELECT * FROM stored
    UNION ALL BY NAME
    SELECT * FROM ${snapshot_archive} WHERE rep_date = (SELECT min(run_date) FROM feed_entities)
), both_sides AS (
    SELECT struct_pack(*COLUMNS(* EXCLUDE (rep_date, removal_date, add_date))) AS payload,
        rep_date, removal_date, add_date, (SELECT min(run_date) FROM feed_entities) AS run_date
    FROM aligned
    WHERE ent_num IS NOT NULL AND country IS NOT NULL
)
SELECT payload.*, rep_date, removal_date, add_date FROM ${merged_rows}
