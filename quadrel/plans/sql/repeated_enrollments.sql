SELECT id, course_id, sec_id, semester, year, COUNT(*) AS copies FROM takes GROUP BY id, course_id, sec_id, semester, year HAVING COUNT(*) > 1
