SELECT * FROM (
  SELECT s.id, s.tot_cred, CAST((SELECT SUM(c.credits) FROM (SELECT DISTINCT * FROM takes) AS t, course AS c
   WHERE c.course_id = t.course_id AND t.id = s.id
     AND t.grade IS NOT NULL AND t.grade <> 'F') AS BIGINT) AS earned
  FROM student AS s WHERE EXISTS (SELECT 1 FROM takes AS t, course AS c
   WHERE c.course_id = t.course_id AND t.id = s.id
     AND t.grade IS NOT NULL AND t.grade <> 'F')) AS x
WHERE tot_cred <> earned
