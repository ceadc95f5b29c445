SELECT title FROM course WHERE dept_name = 'Comp. Sci.' AND credits = 3
