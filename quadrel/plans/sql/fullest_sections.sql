WITH x AS (SELECT course_id, sec_id, semester, year, COUNT(*) AS n FROM (SELECT DISTINCT id, course_id, sec_id, semester, year FROM takes) GROUP BY course_id, sec_id, semester, year)
SELECT course_id, sec_id, semester, year, n AS enrollment_count FROM x WHERE n = (SELECT MAX(n) FROM x)
