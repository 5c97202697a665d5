SELECT ent_num, country, min(run_date) AS first_run,
    ent_num IN (SELECT ent_num FROM prior_history) AS known_entity
FROM ${clean_addresses} ANTI JOIN prior_history USING (ent_num, country)
WHERE ent_num IS NOT NULL AND country IS NOT NULL
GROUP BY ent_num, country
