SELECT address, locality, country, count(DISTINCT ent_num) AS entities,
    count(DISTINCT add_num) AS address_numbers, min(ent_num) AS first_entity
FROM ${latest_places} GROUP BY address, locality, country HAVING entities > 1
