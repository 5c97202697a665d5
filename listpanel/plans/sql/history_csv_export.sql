SELECT ent_num::BIGINT AS ent_num, array_to_string(list_transform(
    [*COLUMNS(*)],
    lambda field:
        if(regexp_matches(field, '[,"\n\r]'), '"' || replace(field, '"', '""') || '"', field)
), ',') AS record_text
FROM (SELECT coalesce(COLUMNS(*)::VARCHAR, '') FROM prior_history)
