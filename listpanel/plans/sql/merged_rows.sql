-- One merge. The enclosing statement's "both_sides" holds stored rows, which have an add date,
-- and incoming ones, which have none, each with the run date.
SELECT * EXCLUDE (pair_added, last_date) REPLACE (
        coalesce(pair_added, run_date) AS add_date,
        coalesce(removal_date,
            CASE WHEN last_date < run_date THEN least(run_date, last_day(last_date + 1)) END
        ) AS removal_date
    ),
    removal_date IS NULL AND last_date < run_date AS closed_now
FROM (
    SELECT *, min(add_date) OVER pair AS pair_added, max(rep_date) OVER pair AS last_date
    FROM both_sides
    WINDOW pair AS (PARTITION BY payload.ent_num, payload.country)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY payload ORDER BY add_date IS NULL, rep_date, removal_date NULLS LAST
    )
)
