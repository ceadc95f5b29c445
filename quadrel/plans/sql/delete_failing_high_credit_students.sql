SELECT id, name, dept_name, tot_cred FROM student WHERE NOT COALESCE(tot_cred > 100 AND id IN (SELECT id FROM takes WHERE grade = 'F'), FALSE)
