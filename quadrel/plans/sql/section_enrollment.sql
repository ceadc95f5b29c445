SELECT course_id, sec_id, semester, year, COUNT(*) AS student_count
FROM (SELECT DISTINCT * FROM takes WHERE year = 2009) AS t
GROUP BY course_id, sec_id, semester, year
ORDER BY course_id ASC, sec_id ASC, semester ASC
