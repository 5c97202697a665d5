SELECT DISTINCT run_date, ent_num, panel_country AS country
FROM ${own_addresses} JOIN ${panel_countries} USING (country)
