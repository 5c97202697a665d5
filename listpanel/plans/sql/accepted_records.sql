SELECT *, try_cast(f[1] AS BIGINT) AS ent_num FROM ${parsed_records}
WHERE f[2] IS NOT NULL AND run_date IN (SELECT run_date FROM ${delivery_validation} WHERE accepted)
