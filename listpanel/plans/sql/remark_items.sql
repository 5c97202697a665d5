WITH texts AS (
    SELECT remarks AS text FROM feed_entities UNION SELECT remarks_cont FROM feed_comments
), filled AS MATERIALIZED (SELECT text FROM ${folded_texts}),
longest AS (
    SELECT ent_num, run_date,
        first(remarks_cont ORDER BY length(remarks_cont) DESC, remarks_cont) AS continuation
    FROM ${clean_comments} SEMI JOIN ${clean_entities} USING (run_date, program_cat, ent_num)
    WHERE remarks_cont IN (SELECT text FROM filled)
    GROUP BY ent_num, run_date
), split AS (
    SELECT ent_num,
        string_split(regexp_replace(concat(text, continuation), '\.\z', ''), '; ') AS parts
    FROM ${main_records} LEFT JOIN filled ON text = remarks
    LEFT JOIN longest USING (ent_num, run_date)
    WHERE run_date = (SELECT max(run_date) FROM feed_entities)
), pieces AS (
    SELECT ent_num, generate_subscripts(parts, 1) AS place, trim(unnest(parts), ' ') AS piece
    FROM split
), labels AS (
    SELECT unnest(['DOB', 'POB', 'nationality', 'Passport', 'Tax ID', 'Registration Number',
        'Hull Number', 'Serial Number', 'Website', 'Linked To:']) AS label
)
SELECT ent_num, (row_number() OVER (PARTITION BY ent_num ORDER BY place))::INT AS item_no,
    coalesce(label, 'other') AS kind,
    if(label IS NULL, piece, trim(substr(piece, length(label) + 1), ' ')) AS item_value
FROM pieces LEFT JOIN labels ON starts_with(piece, label || ' ')
WHERE piece <> ''
