WITH in_force AS (
    SELECT * FROM prior_history
    WHERE rep_date <= DATE '2022-06-15'
        AND (removal_date IS NULL OR removal_date > DATE '2022-06-15')
)
SELECT ent_num, country, min(add_date) OVER pair AS add_date, rep_date, sdn_name, program,
    count(DISTINCT add_num) OVER pair AS addresses, count(DISTINCT alt_num) OVER pair AS aliases
FROM in_force
WINDOW pair AS (PARTITION BY ent_num, country)
QUALIFY 1 = row_number() OVER (
    PARTITION BY ent_num, country ORDER BY rep_date DESC, sdn_name NULLS FIRST, program NULLS FIRST
)
