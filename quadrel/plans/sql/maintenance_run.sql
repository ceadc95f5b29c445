WITH enrolled AS (
  SELECT id, name, dept_name, tot_cred FROM student
  UNION ALL
  SELECT id, name, dept_name, CAST(0 AS INTEGER) FROM instructor WHERE id NOT IN (SELECT id FROM student)
), kept AS (
  SELECT * FROM enrolled WHERE NOT COALESCE(tot_cred = 0 AND id IN (SELECT id FROM instructor), FALSE)
)
SELECT k.id, k.name, k.dept_name, CAST(COALESCE((SELECT SUM(c.credits) FROM (SELECT DISTINCT * FROM takes) AS t, course AS c
   WHERE c.course_id = t.course_id AND t.id = k.id
     AND t.grade IS NOT NULL AND t.grade <> 'F'), 0) AS INTEGER) AS tot_cred FROM kept AS k
