SELECT * FROM (
    SELECT ent_num, country,
        count(*) - count(DISTINCT payload) AS repeated_payload,
        count(DISTINCT add_date) - 1 AS several_add_dates,
        count(*) FILTER (add_date > rep_date) AS added_after_report,
        count(*) FILTER (removal_date <= rep_date) AS removed_too_early,
        count(*) FILTER (day(rep_date + 1) > 1 OR day(add_date + 1) > 1
            OR day(removal_date + 1) > 1) AS not_month_end
    FROM (
        SELECT *, struct_pack(*COLUMNS(* EXCLUDE (rep_date, removal_date, add_date))) AS payload
        FROM prior_history
    )
    GROUP BY ent_num, country
) UNPIVOT (offences FOR rule_name IN (
    repeated_payload, several_add_dates, added_after_report, removed_too_early, not_month_end
))
WHERE offences > 0
