WITH span AS (SELECT min(rep_date) AS first_date, max(rep_date) AS last_date FROM prior_history),
aged AS (
    SELECT if(add_date <= first_date, 'opening', year(add_date) || 'Q' || quarter(add_date))
            AS cohort,
        add_date, removal_date,
        unnest(generate_series(0, date_diff('month', add_date, last_date)))::INT AS age_months
    FROM ${listing_lifetimes}, span
)
SELECT cohort, age_months, count(*) AS observed,
    count(*) FILTER (
        removal_date IS NULL OR removal_date > last_day(add_date + to_months(age_months))
    ) AS retained,
    retained / observed AS retention
FROM aged GROUP BY cohort, age_months
