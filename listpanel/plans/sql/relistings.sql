WITH snapshots AS (SELECT * FROM ${snapshot_archive}),
returned AS (
    SELECT ent_num, country, first_run AS back_on,
        lag(gone_on) OVER (PARTITION BY ent_num, country ORDER BY spell_no) AS gone_on
    FROM ${listing_spells} QUALIFY spell_no > 1
), novelties AS (
    SELECT DISTINCT ent_num, country, min(run_date) AS back_on, true AS is_new
    FROM ${pair_payloads} GROUP BY ent_num, country, payload
)
SELECT returned.*, (back_on - gone_on)::INT AS days_absent, is_new IS NOT NULL AS changed
FROM returned LEFT JOIN novelties USING (ent_num, country, back_on)
