SELECT country, yrqtr, count(*)::INT AS dates, max(date) AS last_date,
    arg_max(levels, date) AS levels, avg(levels) AS mean_levels,
    sum(additions)::BIGINT AS additions, sum(removals)::BIGINT AS removals,
    sum(change)::BIGINT AS change
FROM ${country_panel} GROUP BY country, yrqtr
