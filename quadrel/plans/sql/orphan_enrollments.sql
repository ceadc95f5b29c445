SELECT * FROM (
  SELECT t.id, t.course_id, t.sec_id, t.semester, t.year, t.grade,
         NOT EXISTS (SELECT 1 FROM student AS s WHERE s.id = t.id) AS missing_student,
         NOT EXISTS (SELECT 1 FROM course_section AS cs WHERE cs.course_id = t.course_id AND cs.sec_id = t.sec_id AND cs.semester = t.semester AND cs.year = t.year) AS missing_section
  FROM (SELECT DISTINCT * FROM takes) AS t) AS x
WHERE missing_student OR missing_section
