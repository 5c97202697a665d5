WITH dates AS (SELECT * FROM ${panel_dates})
SELECT country, final_level,
    count(*) FILTER (removal_date IS NULL) AS open_lifetimes,
    count(DISTINCT ent_num) FILTER (removal_date IS NULL) AS open_entities,
    count(*) FILTER (add_date NOT IN (SELECT date FROM dates)) AS lost_additions,
    count(removal_date)
        FILTER (removal_date NOT IN (SELECT date FROM dates WHERE previous_date IS NOT NULL))
        AS lost_removals
FROM ${listing_lifetimes}
JOIN (SELECT country, arg_max(levels, date) AS final_level FROM ${country_panel} GROUP BY country)
    USING (country)
GROUP BY country, final_level
