SELECT te.id, te.year,
       (SELECT COUNT(DISTINCT t.id)
        FROM takes AS t, (SELECT DISTINCT * FROM teaches WHERE id IS NOT NULL) AS s
        WHERE s.id = te.id AND s.year = te.year
          AND t.course_id = s.course_id AND t.sec_id = s.sec_id AND t.semester = s.semester AND t.year = s.year) AS students
FROM (SELECT DISTINCT id, year FROM teaches WHERE id IS NOT NULL) AS te
