WITH grid AS (
    SELECT ent_num, date, previous_date
    FROM (SELECT ent_num, min(rep_date) AS since FROM prior_history GROUP BY ent_num)
    JOIN ${panel_dates} ON date >= since
), standing AS (
    SELECT ent_num, date, previous_date, count(rep_date) > 0 AS listed,
        count(DISTINCT panel_country)::INT AS countries, count(DISTINCT code)::INT AS programs
    FROM grid LEFT JOIN ${rows_in_force} USING (ent_num, date)
    LEFT JOIN ${panel_countries} USING (country)
    LEFT JOIN ${program_codes} USING (program)
    GROUP BY ent_num, date, previous_date
)
SELECT ent_num, date, listed, countries, programs,
    previous_date IS NOT NULL AND listed AND NOT lag(listed, 1, false) OVER entity AS entered,
    NOT listed AND lag(listed, 1, false) OVER entity AS exited
FROM standing
WINDOW entity AS (PARTITION BY ent_num ORDER BY date)
