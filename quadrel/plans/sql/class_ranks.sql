WITH points(grade, p) AS (VALUES ('A+', 40), ('A', 40), ('A-', 37), ('B+', 33), ('B', 30), ('B-', 27), ('C+', 23), ('C', 20), ('C-', 17), ('D', 10), ('F', 0)),
     gpas AS (
       SELECT t.id, min(t.year) AS class_year,
              sum(p.p * c.credits) / nullif(10 * sum(c.credits) FILTER (p.p IS NOT NULL), 0) AS gpa
       FROM (SELECT DISTINCT * FROM takes) t LEFT JOIN course c USING (course_id) LEFT JOIN points p USING (grade)
       GROUP BY t.id)
SELECT id, class_year, gpa,
       CASE WHEN gpa IS NOT NULL THEN rank() OVER (PARTITION BY class_year ORDER BY gpa DESC NULLS LAST) END AS class_rank,
       count(gpa) OVER (PARTITION BY class_year) AS ranked
FROM gpas
