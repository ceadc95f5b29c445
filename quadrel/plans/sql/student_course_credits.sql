SELECT c.course_id, c.title,
       CAST(c.credits * (SELECT COUNT(*) FROM (SELECT DISTINCT id, course_id, sec_id, semester, year FROM takes) AS t WHERE t.id = '30397' AND t.course_id = c.course_id) AS BIGINT) AS sum
FROM course AS c
WHERE c.course_id IN (SELECT course_id FROM takes WHERE id = '30397')
ORDER BY c.course_id ASC, c.title ASC NULLS LAST
