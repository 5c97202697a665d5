WITH texts AS (SELECT vess_flag AS text FROM feed_entities),
vessels AS MATERIALIZED (
    SELECT ent_num, run_date, text AS flag, replace(replace(grt, ',', ''), ' ', '') AS digits,
        CASE WHEN regexp_full_match(digits, '[0-9]{1,9}') THEN digits::BIGINT END AS tons
    FROM ${main_records} LEFT JOIN ${folded_texts} ON text = vess_flag
    WHERE sdn_type = 'vessel'
)
SELECT this.run_date, this.flag, count(*) AS vessels, count(this.tons) AS measured,
    coalesce(sum(this.tons), 0)::BIGINT AS total_grt,
    count(*) FILTER (this.flag <> earlier.flag) AS reflagged
FROM vessels this JOIN ${runs} USING (run_date)
LEFT JOIN vessels earlier ON earlier.ent_num = this.ent_num AND earlier.run_date = previous_run
GROUP BY this.run_date, this.flag
