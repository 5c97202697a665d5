-- Levels and flows of the enclosing statement's "members", for its "keys" and "dates".
WITH compared AS (
    SELECT key, date, bool_or(is_now) AS now, bool_or(NOT is_now) AS was
    FROM (
        SELECT key, date, ent_num, true AS is_now FROM members
        UNION ALL
        SELECT key, dates.date, ent_num, false
        FROM members JOIN dates ON members.date = coalesce(previous_date, dates.date)
    )
    GROUP BY key, date, ent_num
)
SELECT key, date,
    (count(*) FILTER (now))::INT AS levels,
    (count(*) FILTER (NOT was))::INT AS additions,
    (count(*) FILTER (NOT now))::INT AS removals,
    additions - removals AS change
FROM (SELECT * FROM keys, dates) LEFT JOIN compared USING (key, date)
GROUP BY key, date
