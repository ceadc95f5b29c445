SELECT s.id, s.name, s.dept_name, CAST(COALESCE((SELECT SUM(c.credits) FROM (SELECT DISTINCT id, course_id, sec_id, semester, year FROM takes) AS t, course AS c
   WHERE c.course_id = t.course_id AND t.id = s.id), 0) AS INTEGER) AS tot_cred FROM student AS s
