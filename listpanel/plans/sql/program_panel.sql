WITH members AS (
    SELECT code AS key, date, ent_num FROM ${rows_in_force} JOIN ${program_codes} USING (program)
), keys AS (SELECT DISTINCT code AS key FROM ${program_codes}),
dates AS (SELECT * FROM ${panel_dates})
SELECT key AS program_code, * EXCLUDE (key) FROM ${membership_flows}
