SELECT panel.country, date, levels, data_year, population, gdp,
    CASE WHEN population > 0 THEN levels * 1e6 / population END AS per_million,
    CASE WHEN gdp > 0 THEN levels * 1e9 / gdp END AS per_billion_gdp
FROM ${country_panel} panel
ASOF LEFT JOIN country_years ON panel.country = country_years.country AND year(date) >= data_year
