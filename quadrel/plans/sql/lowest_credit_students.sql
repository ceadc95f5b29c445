SELECT id, name, dept_name, tot_cred FROM student ORDER BY tot_cred ASC NULLS LAST, id ASC LIMIT 10
