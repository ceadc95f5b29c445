SELECT dept_name, CAST(SUM(credits) AS BIGINT) AS total_credits FROM course GROUP BY dept_name
