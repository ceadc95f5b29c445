WITH a AS (SELECT t.id, CAST(SUM(c.credits) AS BIGINT) AS c_sum
  FROM (SELECT DISTINCT id, course_id, sec_id, semester, year FROM takes) AS t JOIN course AS c ON c.course_id = t.course_id
  GROUP BY t.id)
SELECT id, c_sum AS credit_sum FROM a WHERE c_sum = (SELECT MAX(c_sum) FROM a)
