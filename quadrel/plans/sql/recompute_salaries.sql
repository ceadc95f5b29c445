SELECT i.id, i.name, i.dept_name, CAST(29001 + 10000 * (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM teaches) AS t WHERE t.id = i.id) AS DECIMAL(18, 2)) AS salary FROM instructor AS i
