SELECT s.id, s.tot_cred, a.c_sum FROM student AS s JOIN (SELECT t.id, CAST(SUM(c.credits) AS BIGINT) AS c_sum
  FROM (SELECT DISTINCT id, course_id, sec_id, semester, year FROM takes) AS t JOIN course AS c ON c.course_id = t.course_id
  GROUP BY t.id) AS a ON a.id = s.id
WHERE s.tot_cred <> a.c_sum
