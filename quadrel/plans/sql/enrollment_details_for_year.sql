SELECT t.id, s.name, t.course_id, c.title, t.sec_id, t.semester, t.year, t.grade
FROM (SELECT DISTINCT * FROM takes WHERE year = 2009) AS t, student AS s, course AS c
WHERE s.id = t.id AND c.course_id = t.course_id
