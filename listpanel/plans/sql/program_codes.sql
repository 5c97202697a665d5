SELECT DISTINCT program, trim(piece, ' ') AS code
FROM (SELECT program, unnest(string_split(program, '] [')) AS piece FROM prior_history)
WHERE NOT list_contains(${null_tokens}, code) AND code <> '-0-'
