SELECT country, metric, date, metric_value
FROM ${country_panel} UNPIVOT (metric_value FOR metric IN (levels, additions, removals, change))
