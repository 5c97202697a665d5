SELECT country, (row_number() OVER (ORDER BY country))::INT AS sort_no
FROM (SELECT DISTINCT country FROM ${country_panel})
