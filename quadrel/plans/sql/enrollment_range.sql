SELECT MAX(n) AS max, MIN(n) AS min FROM (SELECT course_id, sec_id, semester, year, COUNT(*) AS n FROM (SELECT DISTINCT id, course_id, sec_id, semester, year FROM takes) GROUP BY course_id, sec_id, semester, year) AS x
