WITH earned AS (
       SELECT s.id, (SELECT coalesce(sum(c.credits), 0) FROM (SELECT DISTINCT * FROM takes) t JOIN course c USING (course_id)
                     WHERE t.id = s.id AND t.grade <> 'F') AS credits FROM student s),
     taught AS (
       SELECT i.id, 29001 + 10000 * (SELECT count(*) FROM (SELECT DISTINCT * FROM teaches) t WHERE t.id = i.id) AS salary FROM instructor i)
SELECT 'student', s.id, 'deleted', s.tot_cred, NULL, NULL, NULL FROM student s WHERE s.tot_cred = 0 AND s.id IN (SELECT id FROM instructor)
UNION ALL
SELECT 'student', s.id, 'updated', s.tot_cred, e.credits, NULL, NULL FROM student s JOIN earned e USING (id)
WHERE NOT (s.tot_cred IS NOT DISTINCT FROM 0 AND s.id IN (SELECT id FROM instructor)) AND s.tot_cred IS DISTINCT FROM e.credits
UNION ALL
SELECT 'instructor', i.id, 'updated', NULL, NULL, i.salary, t.salary FROM instructor i JOIN taught t USING (id) WHERE i.salary IS DISTINCT FROM t.salary
