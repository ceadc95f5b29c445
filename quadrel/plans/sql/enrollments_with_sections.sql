SELECT t.course_id, t.sec_id, t.semester, t.year, t.id, t.grade
FROM (SELECT DISTINCT * FROM takes) AS t
WHERE EXISTS (SELECT 1 FROM course_section AS cs WHERE cs.course_id = t.course_id AND cs.sec_id = t.sec_id AND cs.semester = t.semester AND cs.year = t.year)
