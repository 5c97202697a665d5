WITH arrivals AS (
    SELECT run_date, feed || program_cat AS file, landed_at::DATE - run_date AS delay,
        list_count([*COLUMNS('^field_')]) = 0 AS is_placeholder
    FROM (
        SELECT run_date, feed, program_cat, landed_at,
            COLUMNS(* EXCLUDE (run_date, feed, program_cat, landed_at))::VARCHAR AS "field_\0"
        FROM (
            SELECT 'entities' AS feed, * FROM feed_entities
            UNION ALL BY NAME SELECT 'addresses' AS feed, * FROM feed_addresses
            UNION ALL BY NAME SELECT 'aliases' AS feed, * FROM feed_aliases
            UNION ALL BY NAME SELECT 'comments' AS feed, * FROM feed_comments
        )
    )
)
SELECT run_date, count(DISTINCT file)::INT AS files_seen,
    (count(DISTINCT file) FILTER (is_placeholder))::INT AS files_closed,
    files_closed = 8 AS complete, count(*) AS row_count,
    count(*) FILTER (delay > 0) AS late_rows, max(delay)::INT AS max_delay_days
FROM arrivals GROUP BY run_date
