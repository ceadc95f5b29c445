SELECT id, name, dept_name, tot_cred FROM student
UNION ALL
SELECT id, name, dept_name, CAST(0 AS INTEGER) FROM instructor WHERE dept_name = 'History'
