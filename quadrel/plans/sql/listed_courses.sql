SELECT course_id, title, dept_name, credits FROM course WHERE course_id IN ('581', '545', '591')
