WITH points(grade, p) AS (VALUES ('A+', 40), ('A', 40), ('A-', 37), ('B+', 33), ('B', 30), ('B-', 27), ('C+', 23), ('C', 20), ('C-', 17), ('D', 10), ('F', 0)),
     rows AS (
       SELECT t.id, t.year, t.semester, c.credits, t.grade, p.p,
              t.year * 10 + CASE t.semester WHEN 'Spring' THEN 1 WHEN 'Summer' THEN 2 WHEN 'Fall' THEN 3 ELSE 4 END AS term
       FROM (SELECT DISTINCT * FROM takes) t LEFT JOIN course c USING (course_id) LEFT JOIN points p USING (grade)),
     terms AS (SELECT DISTINCT id, year, semester, term FROM rows)
SELECT a.id, a.year, a.semester,
       coalesce(sum(r.credits) FILTER (r.term = a.term AND r.semester = a.semester AND r.grade <> 'F'), 0) AS earned,
       coalesce(sum(r.credits) FILTER (r.grade <> 'F'), 0) AS total_earned,
       sum(r.p * r.credits) FILTER (r.term = a.term AND r.semester = a.semester)
         / nullif(10 * sum(r.credits) FILTER (r.term = a.term AND r.semester = a.semester AND r.p IS NOT NULL), 0) AS term_gpa,
       sum(r.p * r.credits) / nullif(10 * sum(r.credits) FILTER (r.p IS NOT NULL), 0) AS gpa
FROM terms a JOIN rows r ON r.id = a.id AND (r.term, r.semester) <= (a.term, a.semester)
GROUP BY a.id, a.year, a.semester, a.term
