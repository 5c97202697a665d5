SELECT date, lag(date) OVER (ORDER BY date) AS previous_date
FROM (SELECT DISTINCT rep_date AS date FROM prior_history)
