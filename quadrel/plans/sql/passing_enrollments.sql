SELECT DISTINCT id, course_id, sec_id, semester, year, grade FROM takes WHERE grade IS NOT NULL AND grade NOT IN ('F', 'D')
