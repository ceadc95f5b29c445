WITH people AS (SELECT 'student' AS table_name, id, dept_name FROM student UNION ALL SELECT 'instructor', id, dept_name FROM instructor),
     names AS (SELECT DISTINCT dept_name AS name, lower(regexp_replace(dept_name, '^\s+|\s+$', '', 'g')) AS form FROM course WHERE dept_name IS NOT NULL)
SELECT p.table_name, p.id, p.dept_name, min(n.name)
FROM people p JOIN names n ON n.form = lower(regexp_replace(p.dept_name, '^\s+|\s+$', '', 'g'))
GROUP BY p.table_name, p.id, p.dept_name
HAVING count(*) = 1 AND min(n.name) <> p.dept_name
