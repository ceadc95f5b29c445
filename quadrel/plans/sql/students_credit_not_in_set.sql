SELECT id, tot_cred FROM student
WHERE NOT EXISTS (SELECT 1 FROM student WHERE id IN ('4', '6', '10'))
   OR (NOT EXISTS (SELECT 1 FROM student WHERE id IN ('4', '6', '10') AND tot_cred IS NULL)
       AND tot_cred IS NOT NULL
       AND tot_cred NOT IN (SELECT tot_cred FROM student WHERE id IN ('4', '6', '10')))
