WITH RECURSIVE edges AS MATERIALIZED (
    SELECT unnest([ent_num, target_num]) AS src, unnest([target_num, ent_num]) AS dst
    FROM ${entity_links} WHERE target_num IS NOT NULL
), reached (ent_num, hops, source_num) USING KEY (ent_num) AS (
    SELECT ent_num, 0, ent_num FROM ${country_members}
    WHERE country = 'Russia' AND run_date = (SELECT max(run_date) FROM feed_entities)
    UNION ALL (
        SELECT dst, min(hops) + 1, min(source_num) FROM reached JOIN edges ON src = ent_num
        WHERE dst NOT IN (SELECT ent_num FROM recurring.reached)
        GROUP BY dst
    )
)
SELECT * FROM reached
