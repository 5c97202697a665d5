WITH panel AS MATERIALIZED (SELECT * FROM ${country_panel}),
paired AS (
    SELECT this.country, this.date, this.levels, past,
        (year(this.date) - year(past.date)) * 12 + month(this.date) - month(past.date) AS months
    FROM panel this JOIN panel past ON past.country = this.country AND past.date <= this.date
)
SELECT country, date, levels,
    (sum(past.additions) FILTER (months < 12))::BIGINT AS additions_12m,
    (sum(past.removals) FILTER (months < 12))::BIGINT AS removals_12m,
    arg_max(past.levels, past.date) FILTER (months >= 12) AS levels_year_ago,
    CASE WHEN levels_year_ago > 0 THEN (levels - levels_year_ago) / levels_year_ago END AS growth
FROM paired GROUP BY country, date, levels
