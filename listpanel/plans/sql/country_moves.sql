WITH later AS MATERIALIZED (SELECT * FROM ${country_members}),
earlier AS (SELECT next_run AS run_date, ent_num, country FROM later JOIN ${runs} USING (run_date))
SELECT lost.country AS origin, gained.country AS destination, count(*) AS moves,
    count(DISTINCT ent_num) AS entities, min(run_date) AS first_run, max(run_date) AS last_run
FROM (SELECT * FROM earlier EXCEPT SELECT * FROM later) lost
JOIN (SELECT * FROM later EXCEPT SELECT * FROM earlier) gained USING (run_date, ent_num)
GROUP BY origin, destination
