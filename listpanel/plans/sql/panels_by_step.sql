-- The panel of each step in the enclosing statement's "histories".
WITH lifetimes AS (
    SELECT step, panel_country AS country, add_date, removal_date
    FROM (SELECT DISTINCT step, ent_num, country, add_date, removal_date FROM histories)
    JOIN ${panel_countries} USING (country)
), dates AS (
    SELECT step, date, date = min(date) OVER (PARTITION BY step) AS is_first
    FROM (SELECT DISTINCT step, rep_date AS date FROM histories)
), cells AS (
    SELECT step, country, date, is_first,
        count(*) FILTER (add_date = date) AS added, count(*) FILTER (removal_date = date) AS removed
    FROM lifetimes JOIN dates USING (step)
    GROUP BY ALL
)
SELECT step, country, date,
    year(date) || 'Q' || quarter(date) AS yrqtr,
    strftime(date, '%Y-%m') AS yrmon,
    (sum(if(is_first, added, added - removed))
        OVER (PARTITION BY step, country ORDER BY date))::INT AS levels,
    if(is_first, 0, added)::INT AS additions,
    removed::INT AS removals,
    additions - removals AS change
FROM cells
