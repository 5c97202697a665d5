SELECT strftime(run_date, '%Y-%m') AS yrmon, panel_country AS country,
    count(DISTINCT ent_num) AS entities, count(DISTINCT add_num) AS addresses
FROM ${clean_addresses} JOIN ${panel_countries} USING (country)
WHERE ent_num IS NOT NULL
GROUP BY yrmon, panel_country
