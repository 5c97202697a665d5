WITH split AS (
    SELECT *, list_transform(
        regexp_extract_all(record_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda field: if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)
    ) AS written
    FROM feed_records JOIN ${delivery_files} USING (file_name)
), cleaned AS (
    SELECT *,
        list_transform(written, lambda field: if(list_contains(${null_tokens}, field), NULL, field))
            AS f
    FROM split
)
SELECT *, CASE
    WHEN len(f) > width THEN 'too_many_fields'
    WHEN f[2] IS NOT NULL AND NOT regexp_full_match(f[1], ' *[0-9]{1,18} *') THEN 'bad_ent_num'
    WHEN feed IN ('addresses', 'aliases') AND NOT regexp_full_match(f[2], ' *[0-9]{1,18} *')
        THEN 'bad_number'
    END AS reason
FROM cleaned
