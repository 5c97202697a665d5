WITH members AS (SELECT country AS key, run_date AS date, ent_num FROM ${country_members}),
keys AS (SELECT DISTINCT key FROM members),
dates AS (SELECT run_date AS date, previous_run AS previous_date FROM ${runs})
SELECT key AS country, date, year(date) || 'Q' || quarter(date) AS yrqtr,
    strftime(date, '%Y-%m') AS yrmon, levels, additions, removals, change
FROM ${membership_flows}
