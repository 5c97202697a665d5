WITH labels AS (
    SELECT country AS raw_country, panel_country, count(DISTINCT ent_num) AS entities
    FROM prior_history LEFT JOIN ${panel_countries} USING (country)
    GROUP BY ALL
), texts AS (
    SELECT panel_country AS text FROM labels UNION SELECT country FROM country_years
), folds AS (SELECT * FROM ${folded_texts}),
spellings AS (
    SELECT coalesce(folded, '') AS spelling, min(country) AS smallest
    FROM country_years LEFT JOIN folds ON text = country GROUP BY ALL
), matched AS (
    SELECT *,
        coalesce(panel_country IN (SELECT country FROM country_years), false) AS has_indicators
    FROM labels LEFT JOIN folds ON text = panel_country
    LEFT JOIN spellings ON spelling = coalesce(folded, '') AND panel_country IS NOT NULL
)
SELECT raw_country, panel_country AS country,
    CASE WHEN panel_country IS NULL THEN 'excluded'
        WHEN panel_country <> raw_country THEN 'recoded' ELSE 'kept' END AS treatment,
    entities, has_indicators, CASE WHEN NOT has_indicators THEN smallest END AS suggestion
FROM matched
