SELECT s.id FROM student AS s
WHERE NOT EXISTS (
  SELECT 1 FROM (SELECT DISTINCT dept_name FROM course WHERE dept_name IS NOT NULL) AS d
  WHERE NOT EXISTS (SELECT 1 FROM takes AS t, course AS c
                    WHERE c.course_id = t.course_id AND t.id = s.id AND c.dept_name = d.dept_name))
