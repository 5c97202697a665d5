WITH cells AS (
    SELECT 'entities' AS feed, run_date, column_name, text FROM feed_entities
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (sdn_name, sdn_type, program, title, call_sign,
        vess_type, tonnage, grt, vess_flag, vess_owner, remarks))
    UNION ALL
    SELECT 'addresses', run_date, column_name, text FROM feed_addresses
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (address, locality, country, add_remarks))
    UNION ALL
    SELECT 'aliases', run_date, column_name, text FROM feed_aliases
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (alt_type, alt_name, alt_remarks))
    UNION ALL
    SELECT 'comments', run_date, 'remarks_cont', remarks_cont FROM feed_comments
)
SELECT feed, run_date, column_name,
    count(*) AS row_count,
    count(*) FILTER (text IS NULL) AS null_count,
    count(*) FILTER (list_contains(${null_tokens}, text)) AS token_count,
    count(*) FILTER (trim(text, ' ') = '-0-') AS filler_count,
    count(DISTINCT text) AS distinct_values,
    max(length(text))::INT AS max_length
FROM cells GROUP BY ALL
