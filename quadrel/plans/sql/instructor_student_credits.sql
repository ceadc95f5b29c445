SELECT i.id, (SELECT s.tot_cred FROM student AS s WHERE s.id = i.id) AS tot_cred FROM instructor AS i
