SELECT t.id, t.course_id, t.sec_id, t.semester, t.year, c.title
FROM (SELECT DISTINCT * FROM teaches) AS t, course AS c WHERE c.course_id = t.course_id
