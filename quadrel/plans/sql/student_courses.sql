SELECT DISTINCT c.course_id, c.title FROM course AS c
WHERE c.course_id IN (SELECT course_id FROM takes WHERE id = '30397')
ORDER BY c.course_id ASC, c.title ASC NULLS LAST
