WITH measured AS (
    SELECT country, date, additions, avg(additions) OVER (
        PARTITION BY country ORDER BY date ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING
    ) AS baseline
    FROM ${country_panel} WHERE date > (SELECT min(rep_date) FROM prior_history)
), leaders AS (
    SELECT panel_country AS country, rep_date AS date, code AS top_program
    FROM prior_history JOIN ${panel_countries} USING (country) JOIN ${program_codes} USING (program)
    WHERE add_date = rep_date
    GROUP BY panel_country, rep_date, code
    QUALIFY 1 = row_number() OVER (
        PARTITION BY panel_country, rep_date ORDER BY count(DISTINCT ent_num) DESC, code
    )
)
SELECT measured.*, coalesce(additions >= 3 AND additions > 3 * baseline, false) AS is_wave,
    top_program
FROM measured LEFT JOIN leaders USING (country, date)
WHERE additions > 0
