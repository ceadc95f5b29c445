SELECT id, name, sec_cnt, salary, CAST(29001 + 10000 * sec_cnt AS BIGINT) AS new_salary
FROM (SELECT i.id, i.name, i.salary, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM teaches) AS t WHERE t.id = i.id) AS sec_cnt FROM instructor AS i) AS x
ORDER BY name ASC NULLS LAST, id ASC
