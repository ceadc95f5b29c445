SELECT course_id, grade, COUNT(*) AS enrollments FROM (SELECT DISTINCT * FROM takes) AS t GROUP BY course_id, grade
