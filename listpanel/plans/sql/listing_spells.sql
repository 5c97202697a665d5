WITH sightings AS (
    SELECT *, run_no - row_number() OVER (PARTITION BY ent_num, country ORDER BY run_no) AS island
    FROM (SELECT DISTINCT ent_num, country, run_date FROM ${own_addresses})
    JOIN ${runs} USING (run_date)
    WHERE country IS NOT NULL
)
SELECT ent_num, country,
    (row_number() OVER (PARTITION BY ent_num, country ORDER BY island))::INT AS spell_no,
    min(run_date) AS first_run, max(run_date) AS last_run, count(*)::INT AS runs,
    arg_max_null(next_run, run_no) AS gone_on, min(run_no) = 1 AS opening
FROM sightings GROUP BY ent_num, country, island
