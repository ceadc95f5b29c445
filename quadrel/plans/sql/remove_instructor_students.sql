SELECT id, name, dept_name, tot_cred FROM student WHERE NOT COALESCE(tot_cred = 0 AND id IN (SELECT id FROM instructor), FALSE)
