WITH RECURSIVE held AS MATERIALIZED (
    SELECT *, count(DISTINCT ent_num) OVER () AS total,
        count(*) OVER (PARTITION BY code) / total AS alone
    FROM (SELECT DISTINCT ent_num, code FROM prior_history JOIN ${program_codes} USING (program))
), subsets AS (
    SELECT ent_num, total, [code] AS codes, alone AS expected FROM held
    UNION ALL
    SELECT ent_num, total, list_append(codes, code), expected * alone
    FROM subsets JOIN held USING (ent_num, total) WHERE code > codes[-1]
)
SELECT codes, count(*) AS entities, entities / total AS support, support / min(expected) AS lift
FROM subsets WHERE len(codes) > 1
GROUP BY codes, total HAVING entities >= 2 AND entities * 1000 >= total
