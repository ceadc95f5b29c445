SELECT c.dept_name, t.year, COUNT(*) AS enrollments, COUNT(DISTINCT t.id) AS students
FROM (SELECT DISTINCT id, course_id, sec_id, semester, year FROM takes) AS t JOIN course AS c ON c.course_id = t.course_id
GROUP BY c.dept_name, t.year
