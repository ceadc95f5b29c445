WITH people AS (
       SELECT s.id, s.dept_name AS d, min(t.year) AS e, max(t.year) AS l, count(*) FILTER (t.grade = 'F') AS f
       FROM student s JOIN (SELECT DISTINCT * FROM takes) t USING (id) GROUP BY s.id, s.dept_name),
     a AS (SELECT *, count(*) OVER (PARTITION BY d, e, l, f) AS n FROM people),
     b AS (SELECT d, e, l, count(*) OVER (PARTITION BY d, e, l) AS n FROM a WHERE n < 10),
     c AS (SELECT d, e, count(*) OVER (PARTITION BY d, e) AS n FROM b WHERE n < 10),
     z AS (SELECT d, count(*) OVER (PARTITION BY d) AS n FROM c WHERE n < 10)
SELECT d AS dept_name, e AS entry_year, l AS last_year, f AS failed FROM a WHERE n >= 10
UNION ALL SELECT d, e, l, NULL FROM b WHERE n >= 10
UNION ALL SELECT d, e, NULL, NULL FROM c WHERE n >= 10
UNION ALL SELECT d, NULL, NULL, NULL FROM z WHERE n >= 10
