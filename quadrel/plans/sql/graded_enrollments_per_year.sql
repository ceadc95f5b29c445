SELECT year, COUNT(grade) AS graded FROM (SELECT DISTINCT * FROM takes) GROUP BY year
