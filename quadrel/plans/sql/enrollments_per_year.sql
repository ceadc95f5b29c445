SELECT year, COUNT(*) AS enrollments FROM (SELECT DISTINCT * FROM takes) GROUP BY year
