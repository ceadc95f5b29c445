SELECT t.id, t.year, t.semester, COUNT(*) AS enrollments,
       CAST(COALESCE(SUM(c.credits), 0) AS BIGINT) AS attempted
FROM (SELECT DISTINCT id, course_id, sec_id, semester, year FROM takes) AS t
LEFT JOIN course AS c ON c.course_id = t.course_id
GROUP BY t.id, t.year, t.semester
