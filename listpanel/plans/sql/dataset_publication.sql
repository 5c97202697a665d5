WITH final_history AS MATERIALIZED (SELECT * FROM ${refresh_restart}),
histories AS (SELECT 0 AS step, * FROM final_history),
panel AS (
    SELECT * EXCLUDE (step), row_number() OVER (ORDER BY country, date) AS record_no
    FROM ${panels_by_step}
), records AS (
    SELECT 'history' AS dataset, NULL::BIGINT AS record_no, [*COLUMNS(*)] AS fields
    FROM (SELECT coalesce(COLUMNS(*)::VARCHAR, '') FROM final_history)
    UNION ALL
    SELECT 'panel', record_no::BIGINT, [*COLUMNS(* EXCLUDE (record_no))]
    FROM (SELECT COLUMNS(*)::VARCHAR FROM panel)
)
SELECT dataset, record_no, array_to_string(list_transform(
    fields,
    lambda field:
        if(regexp_matches(field, '[,"\n\r]'), '"' || replace(field, '"', '""') || '"', field)
), ',') AS record_text
FROM records
UNION ALL
-- The headers that existing readers expect.
VALUES
    ('history', 0, 'Ent_num,SDN_name,SDN_type,Program,Title,Call_sign,Vess_type,Tonnage,GRT,'
        || 'Vess_flag,Vess_owner,Remarks,Add_num,Address,Locality,Country,Add_remarks,Alt_num,'
        || 'Alt_type,Alt_name,Alt_remarks,Remarks_cont,Program_cat,Rep_date,removal_date,add_date'),
    ('panel', 0, 'Country,Date,yrqtr,yrmon,levels,additions,removals,change')
