SELECT MAX(student_count) AS max_enrollment, MIN(student_count) AS min_enrollment
FROM (SELECT (SELECT COUNT(*) FROM (SELECT DISTINCT id, course_id, sec_id, semester, year FROM takes) AS t WHERE t.course_id = cs.course_id AND t.sec_id = cs.sec_id AND t.semester = cs.semester AND t.year = cs.year) AS student_count FROM course_section AS cs) AS x
