-- Each correction followed one move at a time, until it ends or comes back to an id it has seen.
WITH RECURSIVE walks AS (
    SELECT old_id AS origin, new_id AS reached, [old_id] AS seen FROM allstar_id_corrections
    UNION ALL
    SELECT origin, new_id, list_append(seen, old_id)
    FROM walks JOIN allstar_id_corrections ON old_id = reached
    WHERE NOT list_contains(seen, reached)
)
SELECT old_id, reached AS final_id, len(seen) AS hops,
       CASE WHEN hops = 1 THEN 'direct' WHEN hops > 1 THEN 'chained' ELSE 'loop' END AS status
FROM allstar_id_corrections
LEFT JOIN (SELECT * FROM walks WHERE reached NOT IN (SELECT old_id FROM allstar_id_corrections))
       ON origin = old_id
