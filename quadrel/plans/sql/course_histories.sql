SELECT t.id, t.course_id, c.title, COUNT(*) AS attempts,
       COUNT(*) FILTER (WHERE t.grade IS NOT NULL AND t.grade <> 'F') AS passed,
       CAST(c.credits * COUNT(*) AS BIGINT) AS credit_sum
FROM (SELECT DISTINCT * FROM takes) AS t JOIN course AS c ON c.course_id = t.course_id
GROUP BY t.id, t.course_id, c.title, c.credits
