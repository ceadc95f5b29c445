WITH termed AS (
  SELECT *, year * 3 + CASE semester WHEN 'Spring' THEN 0 WHEN 'Summer' THEN 1 WHEN 'Fall' THEN 2 END AS term
  FROM (SELECT DISTINCT * FROM takes) AS t
)
SELECT a.id, a.course_id, a.sec_id, a.semester, a.year, a.grade,
       (SELECT p.year FROM termed AS p WHERE p.id = a.id AND p.course_id = a.course_id
          AND p.grade IS NOT NULL AND p.grade <> 'F' AND p.term IS NOT NULL ORDER BY p.term LIMIT 1) AS first_pass_year,
       (SELECT p.semester FROM termed AS p WHERE p.id = a.id AND p.course_id = a.course_id
          AND p.grade IS NOT NULL AND p.grade <> 'F' AND p.term IS NOT NULL ORDER BY p.term LIMIT 1) AS first_pass_semester
FROM termed AS a
WHERE a.term > (SELECT MIN(p.term) FROM termed AS p WHERE p.id = a.id AND p.course_id = a.course_id
                  AND p.grade IS NOT NULL AND p.grade <> 'F')
