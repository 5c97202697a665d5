WITH texts AS (SELECT DISTINCT ent_num, sdn_name AS text FROM prior_history),
named AS MATERIALIZED (
    SELECT * FROM (
        SELECT ent_num, min(add_date) AS entered_on,
            CASE WHEN count(removal_date) = count(*) THEN max(removal_date) END AS left_on
        FROM prior_history GROUP BY ent_num
    ) JOIN texts USING (ent_num) JOIN ${folded_texts} USING (text)
    WHERE length(folded) >= 8
), couples AS (
    -- DuckDB's edit distance counts bytes, so each couple's code points are mapped to ASCII.
    SELECT old.ent_num AS old_num, new.ent_num AS new_num, old.left_on, new.entered_on,
        old.folded AS a, new.folded AS b,
        array_to_string(list_distinct(string_split(a || b, '')), '') AS letters,
        array_to_string(list_transform(range(1, 128), lambda n: chr(n::INT)), '') AS codes
    FROM named old JOIN named new ON new.entered_on >= old.left_on AND new.ent_num <> old.ent_num
    WHERE abs(length(a) - length(b)) <= 2 AND levenshtein(a, b) <= 8
)
SELECT old_num, new_num,
    min(levenshtein(translate(a, letters, codes), translate(b, letters, codes)))::INT AS distance,
    left_on, entered_on
FROM couples GROUP BY old_num, new_num, left_on, entered_on HAVING distance <= 2
