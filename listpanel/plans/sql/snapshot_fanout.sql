WITH counted AS (
    SELECT run_date, program_cat, ent_num,
        count(*) FILTER (feed = 'entities') AS entity_rows,
        count(*) FILTER (feed = 'addresses') AS address_rows,
        count(*) FILTER (feed = 'aliases') AS alias_rows,
        count(*) FILTER (feed = 'comments') AS comment_rows
    FROM ${clean_rows} GROUP BY ALL HAVING entity_rows > 0
), flattened AS (
    SELECT rep_date AS run_date, program_cat, ent_num, count(*) AS snapshot_rows
    FROM ${snapshot_archive} GROUP BY ALL
)
SELECT run_date, program_cat, ent_num,
    (row_number() OVER (PARTITION BY run_date ORDER BY snapshot_rows DESC, ent_num, program_cat)
    )::INT AS rank_no,
    entity_rows, address_rows, alias_rows, comment_rows, snapshot_rows
FROM counted JOIN flattened USING (run_date, program_cat, ent_num)
QUALIFY rank_no <= 100
