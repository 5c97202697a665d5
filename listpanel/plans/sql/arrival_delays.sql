WITH visible AS MATERIALIZED (
    SELECT run_date, (min(greatest(e.landed_at, a.landed_at))::DATE - run_date)::INT AS delay_days
    FROM ${clean_entities} e JOIN ${clean_addresses} a USING (run_date, program_cat, ent_num)
    WHERE country IS NOT NULL
    GROUP BY run_date, ent_num, country
)
SELECT run_date, delay_days, count(*) AS pairs, (
    SELECT count(*) FROM visible other
    WHERE other.run_date = this.run_date AND other.delay_days > this.delay_days
) AS still_missing
FROM visible this GROUP BY run_date, delay_days
