SELECT * FROM (
  SELECT s.id, s.tot_cred, CAST(COALESCE((SELECT SUM(c.credits) FROM (SELECT DISTINCT * FROM takes) AS t, course AS c
   WHERE c.course_id = t.course_id AND t.id = s.id
     AND t.grade IS NOT NULL AND t.grade <> 'F'), 0) AS BIGINT) AS sum
  FROM student AS s) AS x
WHERE tot_cred IS NOT NULL AND tot_cred <> sum
ORDER BY id ASC
