WITH records AS (
    SELECT DISTINCT 'entities' AS feed, * EXCLUDE (landed_at) FROM ${clean_entities}
    UNION ALL BY NAME
    SELECT DISTINCT 'addresses' AS feed, * EXCLUDE (landed_at) FROM ${clean_addresses}
    UNION ALL BY NAME
    SELECT DISTINCT 'aliases' AS feed, * EXCLUDE (landed_at) FROM ${clean_aliases}
    UNION ALL BY NAME
    SELECT DISTINCT 'comments' AS feed, * EXCLUDE (landed_at) FROM ${clean_comments}
), counted AS (
    SELECT run_date, program_cat, feed, count(records.feed) AS row_count,
        lag(count(records.feed)) OVER (PARTITION BY program_cat, feed ORDER BY run_date)
            AS previous_count
    FROM (SELECT * FROM ${runs}, ${delivery_files})
    LEFT JOIN records USING (run_date, program_cat, feed)
    GROUP BY run_date, program_cat, feed
)
SELECT *, coalesce(row_count * 5 < previous_count * 4, false) AS suspect FROM counted
