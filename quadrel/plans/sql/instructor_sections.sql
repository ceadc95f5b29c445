SELECT DISTINCT id, course_id, sec_id, semester, year FROM teaches WHERE id = '19368'
