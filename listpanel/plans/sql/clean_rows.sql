SELECT 'entities' AS feed, ent_num AS key_value, * EXCLUDE (landed_at) FROM ${clean_entities}
UNION ALL BY NAME
SELECT 'addresses' AS feed, add_num AS key_value, * EXCLUDE (landed_at) FROM ${clean_addresses}
UNION ALL BY NAME
SELECT 'aliases' AS feed, alt_num AS key_value, * EXCLUDE (landed_at) FROM ${clean_aliases}
UNION ALL BY NAME
SELECT 'comments' AS feed, ent_num AS key_value, * EXCLUDE (landed_at) FROM ${clean_comments}
