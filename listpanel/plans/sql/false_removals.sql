SELECT ent_num, country, max(removal_date) AS removal_date, first_run AS listed_since
FROM ${history_backfill}
JOIN (SELECT * FROM ${listing_spells} WHERE gone_on IS NULL) USING (ent_num, country)
GROUP BY ent_num, country, first_run HAVING count(removal_date) = count(*)
