SELECT s.id, s.name, s.dept_name, CAST(COALESCE((SELECT SUM(c.credits) FROM (SELECT DISTINCT * FROM takes) AS t, course AS c
   WHERE c.course_id = t.course_id AND t.id = s.id
     AND t.grade IS NOT NULL AND t.grade <> 'F'), 0) AS INTEGER) AS tot_cred FROM student AS s
