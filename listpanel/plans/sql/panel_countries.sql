-- Every label that has a panel country.
SELECT * FROM (
    SELECT country,
        CASE WHEN country IN ('West Bank', 'Region: Gaza', 'Region: West Bank', 'Palestinian')
            THEN 'West Bank and Gaza' ELSE country END AS panel_country
    FROM (SELECT country FROM prior_history UNION SELECT country FROM feed_addresses)
)
WHERE panel_country NOT LIKE '-%' AND panel_country NOT LIKE 'Region%'
    AND panel_country <> 'undetermined'
