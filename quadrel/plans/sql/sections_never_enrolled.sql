SELECT course_id, sec_id, semester, year FROM course_section
EXCEPT
SELECT course_id, sec_id, semester, year FROM takes
