WITH in_force AS MATERIALIZED (
    SELECT DISTINCT ent_num, date, panel_country
    FROM ${rows_in_force} LEFT JOIN ${panel_countries} USING (country)
), added AS (
    SELECT country, date, previous_date, ent_num, count(*) AS lifetimes
    FROM ${listing_lifetimes} JOIN ${panel_dates} ON add_date = date AND previous_date IS NOT NULL
    GROUP BY ALL
), removed AS (
    SELECT country, date, ent_num, count(*) AS lifetimes
    FROM ${listing_lifetimes} JOIN ${panel_dates} ON removal_date = date
    GROUP BY ALL
), causes AS (
    SELECT country, date, true AS is_added, lifetimes, CASE
        WHEN NOT EXISTS (FROM prior_history h WHERE h.ent_num = a.ent_num AND h.add_date < a.date)
            THEN 'first listing'
        WHEN EXISTS (FROM in_force f WHERE f.ent_num = a.ent_num AND f.date = a.previous_date)
            THEN 'extension'
        ELSE 'comeback'
    END AS cause
    FROM added a
    UNION ALL
    SELECT country, date, false, lifetimes, CASE
        WHEN NOT EXISTS (FROM in_force f WHERE f.ent_num = r.ent_num AND f.date = r.date)
            THEN 'delisting'
        WHEN NOT EXISTS (
            FROM in_force f
            WHERE f.ent_num = r.ent_num AND f.date = r.date AND f.panel_country = r.country
        ) THEN 'departure'
        ELSE 'still listed'
    END
    FROM removed r
)
SELECT country, date, additions,
    count(*) FILTER (cause = 'first listing')::INT AS first_listings,
    count(*) FILTER (cause = 'extension')::INT AS extensions,
    count(*) FILTER (cause = 'comeback')::INT AS comebacks,
    coalesce(sum(lifetimes - 1) FILTER (is_added), 0)::INT AS double_additions,
    removals,
    count(*) FILTER (cause = 'delisting')::INT AS delistings,
    count(*) FILTER (cause = 'departure')::INT AS departures,
    count(*) FILTER (cause = 'still listed')::INT AS still_listed,
    coalesce(sum(lifetimes - 1) FILTER (NOT is_added), 0)::INT AS double_removals
FROM ${country_panel} LEFT JOIN causes USING (country, date)
GROUP BY country, date, additions, removals
