SELECT s.id, s.name, s.dept_name, s.tot_cred FROM student AS s WHERE NOT EXISTS (SELECT 1 FROM takes AS t WHERE t.id = s.id)
