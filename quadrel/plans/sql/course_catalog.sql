SELECT course_id, title, dept_name, credits FROM course
