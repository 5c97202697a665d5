SELECT ent_num, country AS raw_country, add_date, removal_date, panel_country AS country,
    (removal_date - add_date)::INT AS days_listed
FROM (SELECT DISTINCT ent_num, country, add_date, removal_date FROM prior_history)
JOIN ${panel_countries} USING (country)
