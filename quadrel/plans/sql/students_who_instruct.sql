SELECT s.id, s.name, s.dept_name, s.tot_cred FROM student AS s WHERE EXISTS (SELECT 1 FROM instructor AS i WHERE i.id = s.id)
