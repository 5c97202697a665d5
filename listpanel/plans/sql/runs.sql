SELECT run_date,
    row_number() OVER in_order AS run_no,
    lag(run_date) OVER in_order AS previous_run,
    lead(run_date) OVER in_order AS next_run
FROM (SELECT DISTINCT run_date FROM feed_entities)
WINDOW in_order AS (ORDER BY run_date)
