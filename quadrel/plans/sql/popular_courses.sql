SELECT course_id, COUNT(*) AS enrollments FROM (SELECT DISTINCT * FROM takes) GROUP BY course_id HAVING COUNT(*) > 35
