SELECT MAX(salary) AS max_salary, MIN(salary) AS min_salary FROM instructor
