WITH watched AS (
    SELECT unnest([country, NULL]) AS country, removal_date IS NOT NULL AS has_ended,
        (coalesce(removal_date, (SELECT max(rep_date) FROM prior_history)) - add_date)::INT AS days
    FROM ${listing_lifetimes}
    WHERE add_date > (SELECT min(rep_date) FROM prior_history)
), steps AS (
    SELECT country, days AS duration_days, (
        SELECT count(*) FROM watched other
        WHERE other.country IS NOT DISTINCT FROM this.country AND other.days >= this.days
    ) AS at_risk, count(*) AS removed
    FROM watched this WHERE has_ended AND days >= 0
    GROUP BY country, days
)
SELECT *, product(1 - removed / at_risk) OVER (PARTITION BY country ORDER BY duration_days)
    AS survival
FROM steps
