SELECT run_date, ent_num, sdn_name, CASE
    WHEN count(add_num) = 0 THEN 'no_address'
    WHEN count(country) = 0 THEN 'no_country'
    ELSE 'excluded_country' END AS reason
FROM ${main_records}
LEFT JOIN ${own_addresses} USING (run_date, ent_num)
LEFT JOIN ${panel_countries} USING (country)
GROUP BY run_date, ent_num, sdn_name HAVING count(panel_country) = 0
