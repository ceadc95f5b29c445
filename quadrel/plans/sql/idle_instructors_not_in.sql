SELECT id, name FROM instructor WHERE dept_name = 'Marketing' AND id NOT IN (SELECT id FROM teaches)
