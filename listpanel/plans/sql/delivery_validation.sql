WITH counted AS (
    SELECT run_date, file_name, count(record_id) AS records, count(reason) AS bad,
        count(record_id) FILTER (reason IS NULL AND f[2] IS NULL) AS dropped,
        count(record_id) FILTER (reason IS NULL AND f[2] IS NOT NULL) AS kept,
        CASE WHEN records = 0 THEN 'missing' WHEN bad > 0 THEN 'bad' ELSE 'ok' END AS status
    FROM (SELECT * FROM (SELECT DISTINCT run_date FROM feed_records), ${delivery_files})
    LEFT JOIN ${parsed_records} USING (run_date, file_name)
    GROUP BY run_date, file_name
)
SELECT *, bool_and(status = 'ok') OVER (PARTITION BY run_date) AS accepted FROM counted
