WITH months AS (
    SELECT last_day(unnest(generate_series(
        date_trunc('month', min(rep_date)), date_trunc('month', max(rep_date)), INTERVAL 1 MONTH
    ))) AS date, last_day(min(rep_date)) AS first_date
    FROM prior_history
)
SELECT country, date,
    year(date) || 'Q' || quarter(date) AS yrqtr,
    strftime(date, '%Y-%m') AS yrmon,
    (count(*) FILTER (add_date <= date) - count(*) FILTER (removal_date <= date))::INT AS levels,
    (count(*) FILTER (last_day(add_date) = date AND date > first_date))::INT AS additions,
    (count(*) FILTER (last_day(removal_date) = date OR (removal_date < date AND date = first_date))
    )::INT AS removals,
    additions - removals AS change
FROM ${listing_lifetimes}, months
GROUP BY country, date
