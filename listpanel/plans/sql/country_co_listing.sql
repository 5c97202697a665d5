WITH members AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY run_date, country) AS size FROM ${country_members}
)
SELECT run_date, a.country AS country_a, b.country AS country_b, count(*) AS shared,
    shared / (a.size + b.size - shared) AS jaccard
FROM members a JOIN members b USING (run_date, ent_num)
WHERE a.country < b.country
GROUP BY run_date, a.country, b.country, a.size, b.size
