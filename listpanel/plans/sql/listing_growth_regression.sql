-- Country and year means are subtracted in turn until nothing is left of either effect.
WITH RECURSIVE output AS (
    SELECT country, data_year, ln(gdp) AS log_gdp FROM country_years WHERE isfinite(gdp) AND gdp > 0
), horizons AS (
    SELECT unnest([0, 1, 2]) AS horizon
), year_ends AS MATERIALIZED (
    SELECT country, year(date) AS period, ln(1 + greatest(arg_max(levels, date), 0)) AS x
    FROM ${country_panel}
    GROUP BY ALL
), swept AS (
    SELECT 0 AS sweep, horizon, year_ends.country, period, x, later.log_gdp - earlier.log_gdp AS y
    FROM year_ends, horizons, output earlier, output later
    WHERE earlier.country = year_ends.country AND earlier.data_year = period - 1
        AND later.country = year_ends.country AND later.data_year = period + horizon
    UNION ALL
    SELECT sweep + 1, horizon, country, period, x - avg(x) OVER effect, y - avg(y) OVER effect
    FROM swept
    WHERE sweep < 300
    WINDOW effect AS (PARTITION BY horizon, if(sweep % 2 = 0, country, period::VARCHAR))
), fitted AS (
    SELECT *, sum(x * x) OVER model AS variation,
        CASE WHEN variation >= 0.000001 THEN sum(x * y) OVER model / variation END AS slope
    FROM swept
    WHERE sweep = 300
    WINDOW model AS (PARTITION BY horizon)
), clusters AS (
    SELECT horizon, country, variation, slope, count(*) AS n, sum(x * (y - slope * x)) AS score
    FROM fitted
    GROUP BY ALL
)
SELECT horizon, coalesce(sum(n), 0)::BIGINT AS observations, count(country) AS countries,
    max(slope) AS coefficient, sqrt(sum(score * score)) / max(variation) AS std_error
FROM horizons LEFT JOIN clusters USING (horizon)
GROUP BY horizon
