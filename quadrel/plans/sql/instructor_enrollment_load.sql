SELECT id, year, COUNT(*) AS sections, CAST(SUM(n) AS BIGINT) AS enrollments
FROM (SELECT te.id, te.year,
             (SELECT COUNT(*) FROM (SELECT DISTINCT id, course_id, sec_id, semester, year FROM takes) AS t
              WHERE t.course_id = te.course_id AND t.sec_id = te.sec_id AND t.semester = te.semester AND t.year = te.year) AS n
      FROM (SELECT DISTINCT id, course_id, sec_id, semester, year FROM teaches WHERE id IS NOT NULL) AS te) AS x
GROUP BY id, year
