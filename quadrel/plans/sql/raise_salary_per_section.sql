SELECT id, name, dept_name,
       CAST(CASE WHEN n > 0 THEN salary + 100 * n ELSE salary END AS DECIMAL(18, 2)) AS salary
FROM (SELECT i.*, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM teaches) AS t WHERE t.id = i.id) AS n FROM instructor AS i) AS x
