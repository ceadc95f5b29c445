SELECT course_id, title, dept_name, credits FROM course WHERE credits = (SELECT MAX(credits) FROM course)
