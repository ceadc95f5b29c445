SELECT id, CAST(COALESCE(tot_cred, 0) AS INTEGER) AS tot_cred FROM student
