WITH regions AS (
    SELECT country AS panel_country, arg_max(world_region, data_year) AS region
    FROM country_years WHERE world_region IS NOT NULL GROUP BY country
), placed AS MATERIALIZED (
    SELECT date, coalesce(region, 'unassigned') AS world_region, panel_country, ent_num
    FROM ${rows_in_force} JOIN ${panel_countries} USING (country)
    LEFT JOIN regions USING (panel_country)
)
SELECT date, world_region, count(DISTINCT ent_num) AS entities,
    count(DISTINCT panel_country) AS countries, entities / world AS world_share
FROM placed
JOIN (SELECT date, count(DISTINCT ent_num) AS world FROM placed GROUP BY date) USING (date)
GROUP BY date, world_region, world
