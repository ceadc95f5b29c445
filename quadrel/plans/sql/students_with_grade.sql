SELECT DISTINCT name FROM student
WHERE id IN (SELECT id FROM takes WHERE grade = 'A+'
             AND course_id IN (SELECT course_id FROM course WHERE dept_name = 'Languages'))
ORDER BY name ASC NULLS LAST
